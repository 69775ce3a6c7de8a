WITH per_load AS (
    SELECT *, [id_cliente, tipo_conta::VARCHAR, limite_cheque_especial::VARCHAR, status::VARCHAR]
        AS terms
    FROM ranked_contas
    QUALIFY place = min(place) OVER (PARTITION BY id_conta, timestamp_ingestao)
), starts AS (
    SELECT * FROM per_load
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY id_conta ORDER BY place DESC)
)
SELECT id_conta, (row_number() OVER loads)::INTEGER AS version_number,
    id_cliente, tipo_conta, limite_cheque_especial, status, timestamp_ingestao AS valid_from,
    lead(timestamp_ingestao) OVER loads AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW loads AS (PARTITION BY id_conta ORDER BY timestamp_ingestao)
