WITH grid AS (
    SELECT categoria, unnest((SELECT list(data) FROM dim_tempo)) AS data
    FROM (SELECT DISTINCT categoria FROM approved_purchases)
), totals AS (
    SELECT g.categoria, g.data, coalesce(sum(valor), 0)::DECIMAL(27, 4) AS valor_total
    FROM grid g
    LEFT JOIN approved_purchases p
        ON p.data = g.data AND p.categoria IS NOT DISTINCT FROM g.categoria
    GROUP BY ALL
)
SELECT *, (avg(valor_total) OVER (days ROWS 6 PRECEDING))::DOUBLE AS mean_7d,
    (valor_total - lag(valor_total, 7) OVER days)::DOUBLE
        / nullif(lag(valor_total, 7) OVER days, 0)::DOUBLE AS week_change
FROM totals WINDOW days AS (PARTITION BY categoria ORDER BY data)
