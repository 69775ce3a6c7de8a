-- Silver transactions with the short names that reports use.
SELECT *, data_processamento AS data, valor_total_transacao AS valor,
    date_trunc('month', data_processamento)::DATE AS month_start,
    CASE WHEN id_cartao IS NULL THEN 'pix' ELSE 'cartao' END AS canal
FROM silver_transacoes
