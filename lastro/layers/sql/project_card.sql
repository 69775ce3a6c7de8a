SELECT id_transacao, id_cartao, valor_total AS valor_total_transacao, parcelas, valor_parcela,
    estabelecimento, categoria, cidade_estabelecimento, estado_estabelecimento, modalidade, status,
    "timestamp" AS timestamp_transacao, data_processamento,
    timestamp_ingestao_bronze AS timestamp_ingestao, filename
FROM transacoes_cartao
