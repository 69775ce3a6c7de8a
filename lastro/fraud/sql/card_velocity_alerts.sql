SELECT id_transacao, id_cartao, timestamp_transacao, count(*) OVER recent AS n_attempts,
    count(*) FILTER (status = 2) OVER recent AS n_declined,
    (sum(valor) OVER recent)::DECIMAL(27, 4) AS valor_total
FROM payments WHERE canal = 'cartao'
WINDOW recent AS (
    PARTITION BY id_cartao ORDER BY timestamp_transacao RANGE INTERVAL 600 SECONDS PRECEDING
)
QUALIFY n_attempts >= 5
