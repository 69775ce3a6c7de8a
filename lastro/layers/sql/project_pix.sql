SELECT id_transacao, id_conta_origem, id_conta_destino, valor AS valor_total_transacao,
    chave_pix_destino, tipo_chave AS tipo_chave_pix_destino, descricao AS descricao_pix, status,
    "timestamp" AS timestamp_transacao, data_processamento,
    timestamp_ingestao_bronze AS timestamp_ingestao, filename
FROM transacoes_pix
