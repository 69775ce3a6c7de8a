SELECT grouping(month_start, canal, estado)::INTEGER AS rollup_level, month_start, canal, estado,
    count(*) AS n_transacoes, count(*) FILTER (status = 1) AS n_approved,
    count(*) FILTER (status = 2) AS n_declined,
    coalesce(sum(valor) FILTER (status = 1), 0)::DECIMAL(27, 4) AS valor_approved,
    n_approved / n_transacoes AS approval_rate, count(DISTINCT id_cliente) AS n_clientes
FROM (SELECT *, date_trunc('month', data)::DATE AS month_start FROM fct_transacoes)
LEFT JOIN dim_cliente USING (id_cliente)
GROUP BY CUBE (month_start, canal, estado) HAVING count(*) > 0
