WITH overdrawn AS (
    SELECT *, data - (row_number() OVER (PARTITION BY id_conta ORDER BY data))::INTEGER AS run
    FROM daily_balances WHERE balance < 0
)
SELECT id_conta, min(data) AS start_date, max(data) AS end_date, count(*)::INTEGER AS n_days,
    min(balance)::DECIMAL(27, 4) AS lowest_balance,
    min(balance) < -coalesce(limite_cheque_especial, 0) AS over_limit,
    max(data) = (SELECT max(t.data) FROM dim_tempo t) AS is_open
FROM overdrawn JOIN silver_contas USING (id_conta)
GROUP BY id_conta, limite_cheque_especial, run
