WITH loads AS (
    SELECT 'clientes' AS entidade, timestamp_ingestao_bronze AS next_load FROM clientes
    UNION SELECT 'contas', timestamp_ingestao_bronze FROM contas
    UNION SELECT 'cartoes', timestamp_ingestao_bronze FROM cartoes
    UNION SELECT 'transacoes_pix', timestamp_ingestao_bronze FROM transacoes_pix
    UNION SELECT 'transacoes_cartao', timestamp_ingestao_bronze FROM transacoes_cartao
), waits AS (
    SELECT entidade, lag(next_load) OVER (PARTITION BY entidade ORDER BY next_load) AS last_load,
        next_load, date_diff('microsecond', last_load, next_load) / 60e6 AS silent_minutes
    FROM loads
)
SELECT *, median(silent_minutes) OVER (PARTITION BY entidade) AS usual_minutes
FROM waits
QUALIFY silent_minutes > 1.5 * usual_minutes
