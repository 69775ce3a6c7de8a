WITH members AS (
    SELECT id_cliente, date_trunc('month', data_cadastro)::DATE AS cohort_month FROM silver_clientes
), months AS (
    SELECT DISTINCT date_trunc('month', data)::DATE AS month_start FROM dim_tempo
), paid AS (
    SELECT DISTINCT id_cliente, date_trunc('month', data)::DATE AS month_start, true AS active
    FROM fct_transacoes WHERE status = 1
)
SELECT cohort_month, month_start,
    date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
    count(*) AS cohort_size, count(active) AS n_active, count(active) / count(*) AS retention
FROM members
JOIN months ON month_start >= cohort_month
LEFT JOIN paid USING (id_cliente, month_start)
GROUP BY cohort_month, month_start
