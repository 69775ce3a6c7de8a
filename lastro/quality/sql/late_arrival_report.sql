SELECT data, canal, lag_days, count(*) AS n_transacoes, sum(valor)::DECIMAL(27, 4) AS valor_total,
    max(arrived) AS share_arrived
FROM (
    SELECT *, (timestamp_ingestao::DATE - data)::INTEGER AS lag_days,
        cume_dist() OVER (PARTITION BY data, canal ORDER BY timestamp_ingestao::DATE) AS arrived
    FROM payments
)
GROUP BY ALL
