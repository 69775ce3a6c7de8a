SELECT id_transacao, id_cartao, id_conta_origem, id_conta_destino, chave_pix_destino,
    tipo_chave AS tipo_chave_pix_destino, descricao AS descricao_pix,
    TRY_CAST(coalesce(valor, valor_total)::VARCHAR AS DECIMAL(17, 4)) AS valor_total_transacao,
    TRY_CAST(parcelas AS INTEGER) AS parcelas,
    TRY_CAST(valor_parcela::VARCHAR AS DECIMAL(17, 4)) AS valor_parcela,
    estabelecimento, categoria, cidade_estabelecimento, estado_estabelecimento, modalidade,
    list_position(['aprovada', 'recusada', 'pendente', 'estornada'], status)::TINYINT AS status,
    TRY_CAST("timestamp" AS TIMESTAMP) AS timestamp_transacao,
    TRY_CAST(data_processamento AS DATE) AS data_processamento,
    timestamp_ingestao_bronze AS timestamp_ingestao, filename
FROM (FROM checked_transacoes_pix UNION ALL BY NAME FROM checked_transacoes_cartao)
WHERE bad_columns = ''
