SELECT id_conta, (coalesce(saldo_inicial, 0) + coalesce(sum(amount), 0))::DECIMAL(27, 4) AS balance,
    count(amount) AS n_movements, max(timestamp_transacao) AS last_movement
FROM silver_contas LEFT JOIN account_statement USING (id_conta)
GROUP BY id_conta, saldo_inicial
