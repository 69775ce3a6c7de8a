WITH activity AS (
    SELECT id_conta, data FROM fct_transacoes WHERE status = 1
    UNION ALL SELECT id_conta_destino, data FROM approved_transfers
), idle AS (
    SELECT id_conta, id_cliente, max(data) AS last_activity,
        ((SELECT max(p.data) FROM payments p) - max(data))::INTEGER AS idle_days
    FROM silver_contas LEFT JOIN activity USING (id_conta)
    WHERE status = 1 GROUP BY id_conta, id_cliente
)
SELECT * FROM idle WHERE last_activity IS NULL OR idle_days >= 30
