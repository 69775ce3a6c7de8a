-- Every account on every day of the calendar.
WITH days AS (
    SELECT id_conta, saldo_inicial, unnest((SELECT list(data) FROM dim_tempo)) AS data
    FROM silver_contas
), flows AS (
    SELECT id_conta, data, count(*) AS n, sum(amount) AS flow FROM account_statement GROUP BY ALL
)
SELECT id_conta, data, coalesce(n, 0) AS n, coalesce(flow, 0) AS flow,
    coalesce(saldo_inicial, 0) + sum(coalesce(flow, 0)) OVER (PARTITION BY id_conta ORDER BY data)
        AS balance
FROM days LEFT JOIN flows USING (id_conta, data)
