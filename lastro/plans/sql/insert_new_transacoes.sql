SELECT * FROM silver_transacoes WHERE timestamp_ingestao >= TIMESTAMP '2024-03-01'
