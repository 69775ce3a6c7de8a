WITH measured AS (
    SELECT id_cliente, (max(max(data)) OVER () - max(data))::INTEGER AS recency_days,
        count(*) AS frequency, sum(valor)::DECIMAL(27, 4) AS monetary, count(*) OVER () AS n
    FROM fct_transacoes WHERE status = 1 AND id_cliente IS NOT NULL GROUP BY id_cliente
)
SELECT * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // n)::INTEGER AS m_score
FROM measured
