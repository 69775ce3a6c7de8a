-- The three lineage columns are always filled and do not count.
SELECT 'clientes' AS entidade, filename, id_cliente AS record_id,
    list_count([UNPACK(COLUMNS(*)::VARCHAR)])::INTEGER - 3 AS n_filled,
    origem_arquivo, timestamp_ingestao_bronze
FROM landed_clientes
UNION ALL
SELECT 'contas' AS entidade, filename, id_conta AS record_id,
    list_count([UNPACK(COLUMNS(*)::VARCHAR)])::INTEGER - 3 AS n_filled,
    origem_arquivo, timestamp_ingestao_bronze
FROM landed_contas
UNION ALL
SELECT 'cartoes' AS entidade, filename, id_cartao AS record_id,
    list_count([UNPACK(COLUMNS(*)::VARCHAR)])::INTEGER - 3 AS n_filled,
    origem_arquivo, timestamp_ingestao_bronze
FROM landed_cartoes
UNION ALL
SELECT 'transacoes_pix' AS entidade, filename, id_transacao AS record_id,
    list_count([UNPACK(COLUMNS(*)::VARCHAR)])::INTEGER - 3 AS n_filled,
    origem_arquivo, timestamp_ingestao_bronze
FROM landed_transacoes_pix
UNION ALL
SELECT 'transacoes_cartao' AS entidade, filename, id_transacao AS record_id,
    list_count([UNPACK(COLUMNS(*)::VARCHAR)])::INTEGER - 3 AS n_filled,
    origem_arquivo, timestamp_ingestao_bronze
FROM landed_transacoes_cartao
