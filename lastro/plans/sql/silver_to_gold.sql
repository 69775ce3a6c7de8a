SELECT ano, mes, canal, tipo_conta, estado, count(*) AS n_transacoes,
    count(*) FILTER (f.status = 1) AS n_approved,
    coalesce(sum(valor) FILTER (f.status = 1), 0)::DECIMAL(27, 4) AS valor_approved
FROM fct_transacoes f
JOIN dim_tempo USING (data)
LEFT JOIN dim_conta USING (id_conta)
LEFT JOIN dim_cliente c ON c.id_cliente = f.id_cliente
GROUP BY ALL
