-- The true counts that approx_active_customers estimates.
SELECT t.data, count(id_cliente) FILTER (f.data = t.data) AS n_transacoes,
    count(DISTINCT id_cliente) FILTER (f.data = t.data) AS active_1d,
    count(DISTINCT id_cliente) FILTER (f.data > t.data - 7) AS active_7d,
    count(DISTINCT id_cliente) AS active_30d
FROM dim_tempo t
LEFT JOIN (FROM fct_transacoes WHERE status = 1) f ON f.data BETWEEN t.data - 29 AND t.data
GROUP BY t.data
