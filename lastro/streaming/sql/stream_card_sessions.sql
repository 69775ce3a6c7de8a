WITH gaps AS (
    SELECT *, timestamp_transacao > INTERVAL 1800 SECONDS + lag(timestamp_transacao) OVER (
        PARTITION BY id_cartao ORDER BY timestamp_transacao
    ) AS opens
    FROM payments WHERE canal = 'cartao'
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id_cartao ORDER BY timestamp_transacao) AS n
    FROM gaps
)
SELECT id_cartao, min(timestamp_transacao) AS session_start,
    max(timestamp_transacao) AS session_end, count(*) AS n_transacoes,
    coalesce(sum(valor) FILTER (status = 1), 0)::DECIMAL(27, 4) AS valor_approved
FROM numbered GROUP BY id_cartao, n
