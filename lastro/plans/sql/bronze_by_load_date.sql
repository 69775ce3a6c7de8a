WITH stored(entidade, record_id, filename, loaded) AS (
    SELECT 'clientes', id_cliente, filename, timestamp_ingestao_bronze
    FROM (FROM clientes UNION ALL BY NAME FROM landed_clientes)
    UNION ALL
    SELECT 'contas', id_conta, filename, timestamp_ingestao_bronze
    FROM (FROM contas UNION ALL BY NAME FROM landed_contas)
    UNION ALL
    SELECT 'cartoes', id_cartao, filename, timestamp_ingestao_bronze
    FROM (FROM cartoes UNION ALL BY NAME FROM landed_cartoes)
    UNION ALL
    SELECT 'transacoes_pix', id_transacao, filename, timestamp_ingestao_bronze
    FROM (FROM transacoes_pix UNION ALL BY NAME FROM landed_transacoes_pix)
    UNION ALL
    SELECT 'transacoes_cartao', id_transacao, filename, timestamp_ingestao_bronze
    FROM (FROM transacoes_cartao UNION ALL BY NAME FROM landed_transacoes_cartao)
)
SELECT entidade, loaded::DATE AS load_date, count(*) AS n_rows, count(DISTINCT loaded) AS n_loads,
    count(DISTINCT filename) AS n_source_files, count(DISTINCT record_id) AS n_keys
FROM stored GROUP BY ALL
