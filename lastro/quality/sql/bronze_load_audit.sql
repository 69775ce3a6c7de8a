WITH lineage (entidade, record_id, filename, loaded) AS (
    SELECT 'clientes', id_cliente, filename, timestamp_ingestao_bronze
    FROM clientes
    UNION ALL
    SELECT 'contas', id_conta, filename, timestamp_ingestao_bronze
    FROM contas
    UNION ALL
    SELECT 'cartoes', id_cartao, filename, timestamp_ingestao_bronze
    FROM cartoes
    UNION ALL
    SELECT 'transacoes_pix', id_transacao, filename, timestamp_ingestao_bronze
    FROM transacoes_pix
    UNION ALL
    SELECT 'transacoes_cartao', id_transacao, filename, timestamp_ingestao_bronze
    FROM transacoes_cartao
), marked AS (
    SELECT *, loaded > min(loaded) OVER (PARTITION BY entidade, filename) AS again,
        loaded = min(loaded) OVER (PARTITION BY entidade, record_id) AS is_new
    FROM lineage
)
SELECT entidade, loaded AS timestamp_ingestao_bronze, count(*) AS n_rows,
    count(DISTINCT filename) AS n_files,
    count(DISTINCT filename) FILTER (again) AS n_reloaded_files,
    count(*) FILTER (again) AS n_reloaded_rows,
    count(DISTINCT record_id) FILTER (is_new) AS n_new_keys
FROM marked GROUP BY ALL
