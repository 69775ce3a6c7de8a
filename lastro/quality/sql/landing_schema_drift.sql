WITH fields AS (
    SELECT entidade, filename, recebido_em, field.key AS field_name,
        CASE
            WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type)
        END AS json_type
    FROM landed_records, LATERAL json_each(record) field
)
SELECT f.entidade, field_name, json_type, count(*) AS n_records,
    count(DISTINCT filename) AS n_files, min(recebido_em) AS first_seen,
    count(column_name) > 0 AS is_known
FROM fields f
LEFT JOIN bronze_column_profile p ON p.entidade = f.entidade AND column_name = field_name
GROUP BY ALL
