SELECT id_conta, date_trunc('month', data)::DATE AS month_start, sum(n)::BIGINT AS n_movements,
    sum(flow)::DECIMAL(27, 4) AS net_flow,
    arg_max(balance, data)::DECIMAL(27, 4) AS closing_balance,
    avg(balance)::DOUBLE AS mean_daily_balance
FROM daily_balances GROUP BY ALL
