WITH cells AS (
    SELECT 'clientes' AS entidade, * FROM (
        SELECT struct_pack(text := COLUMNS(t.*)::VARCHAR, kind := typeof(COLUMNS(t.*)),
            counts := filename IS NOT NULL) AS "\0"
        FROM (VALUES (1)) LEFT JOIN clientes t ON true
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'contas' AS entidade, * FROM (
        SELECT struct_pack(text := COLUMNS(t.*)::VARCHAR, kind := typeof(COLUMNS(t.*)),
            counts := filename IS NOT NULL) AS "\0"
        FROM (VALUES (1)) LEFT JOIN contas t ON true
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cartoes' AS entidade, * FROM (
        SELECT struct_pack(text := COLUMNS(t.*)::VARCHAR, kind := typeof(COLUMNS(t.*)),
            counts := filename IS NOT NULL) AS "\0"
        FROM (VALUES (1)) LEFT JOIN cartoes t ON true
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'transacoes_pix' AS entidade, * FROM (
        SELECT struct_pack(text := COLUMNS(t.*)::VARCHAR, kind := typeof(COLUMNS(t.*)),
            counts := filename IS NOT NULL) AS "\0"
        FROM (VALUES (1)) LEFT JOIN transacoes_pix t ON true
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'transacoes_cartao' AS entidade, * FROM (
        SELECT struct_pack(text := COLUMNS(t.*)::VARCHAR, kind := typeof(COLUMNS(t.*)),
            counts := filename IS NOT NULL) AS "\0"
        FROM (VALUES (1)) LEFT JOIN transacoes_cartao t ON true
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT entidade, column_name, count(*) FILTER (cell.counts) AS n_rows,
    n_rows - count(cell.text) AS n_null, count(*) FILTER (trim(cell.text, ' ') = '') AS n_blank,
    count(DISTINCT if(cell.kind = 'DOUBLE' AND cell.text = '-0.0', '0.0', cell.text)) AS n_distinct,
    (max(length(cell.text)) FILTER (cell.kind = 'VARCHAR'))::INTEGER AS max_length
FROM cells
WHERE column_name NOT IN ('filename', 'timestamp_ingestao_bronze', 'origem_arquivo')
GROUP BY entidade, column_name
