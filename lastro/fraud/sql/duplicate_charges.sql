SELECT id_transacao, lag(id_transacao) OVER alike AS previous_id, id_cartao, estabelecimento, valor,
    epoch_us(timestamp_transacao) - epoch_us(lag(timestamp_transacao) OVER alike) AS gap_micros
FROM approved_purchases WHERE estabelecimento IS NOT NULL
WINDOW alike AS (
    PARTITION BY id_cartao, estabelecimento, valor ORDER BY timestamp_transacao, id_transacao
)
QUALIFY gap_micros <= 120000000
