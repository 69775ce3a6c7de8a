SELECT 'clientes' AS entidade, id_cliente AS record_id,
    filename, timestamp_ingestao_bronze, bad_columns
FROM checked_clientes WHERE bad_columns <> ''
UNION ALL
SELECT 'contas' AS entidade, id_conta AS record_id,
    filename, timestamp_ingestao_bronze, bad_columns
FROM checked_contas WHERE bad_columns <> ''
UNION ALL
SELECT 'cartoes' AS entidade, id_cartao AS record_id,
    filename, timestamp_ingestao_bronze, bad_columns
FROM checked_cartoes WHERE bad_columns <> ''
UNION ALL
SELECT 'transacoes_pix' AS entidade, id_transacao AS record_id,
    filename, timestamp_ingestao_bronze, bad_columns
FROM checked_transacoes_pix WHERE bad_columns <> ''
UNION ALL
SELECT 'transacoes_cartao' AS entidade, id_transacao AS record_id,
    filename, timestamp_ingestao_bronze, bad_columns
FROM checked_transacoes_cartao WHERE bad_columns <> ''
