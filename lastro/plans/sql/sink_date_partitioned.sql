SELECT unnest(['parquet', 'json']) AS file_format, data, count(*) AS n_rows,
    sum(valor)::DECIMAL(27, 4) AS valor_total, max(timestamp_transacao) AS last_transacao,
    max(timestamp_ingestao) >= TIMESTAMP '2024-03-01' AS rewritten
FROM payments GROUP BY data
