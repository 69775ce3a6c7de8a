SELECT floor(score_credito / 100)::BIGINT * 100 AS score_band, bandeira, count(*) AS n_cartoes,
    sum(limite_total)::DECIMAL(27, 4) AS limit_granted,
    sum(limite_total - limite_disponivel)::DECIMAL(27, 4) AS limit_used,
    limit_used::DOUBLE / nullif(limit_granted, 0)::DOUBLE AS utilization
FROM silver_cartoes c
LEFT JOIN silver_contas USING (id_conta)
LEFT JOIN silver_clientes USING (id_cliente)
WHERE c.status = 1 AND limite_total IS NOT NULL AND limite_disponivel IS NOT NULL
GROUP BY score_band, bandeira
