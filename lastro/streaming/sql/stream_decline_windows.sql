SELECT quarter_hour - to_minutes(back) AS window_start, categoria, count(*) AS n_attempts,
    count(*) FILTER (status = 2) AS n_declined, n_declined / n_attempts AS decline_rate
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, timestamp_transacao) AS quarter_hour,
        unnest([0, 15, 30, 45]) AS back
    FROM payments WHERE canal = 'cartao'
)
GROUP BY window_start, categoria
