-- Each bronze row with the names of its faulty columns, which are empty for a valid one.
SELECT *, concat_ws(',',
    CASE WHEN cep IS NOT NULL
        AND TRY_CAST(regexp_replace(cep, '\D', '', 'g') AS INTEGER) IS NULL
        THEN 'cep' END,
    CASE WHEN NOT regexp_full_match(data_cadastro, '\d{4}-\d\d-\d\d')
        OR (data_cadastro IS NOT NULL AND coalesce(year(TRY_CAST(data_cadastro AS DATE)), 0) < 1)
        THEN 'data_cadastro' END,
    CASE WHEN NOT regexp_full_match(data_nascimento, '\d{4}-\d\d-\d\d')
        OR (data_nascimento IS NOT NULL AND coalesce(year(TRY_CAST(data_nascimento AS DATE)), 0) < 1)
        THEN 'data_nascimento' END,
    CASE WHEN coalesce(trim(id_cliente, ' '), '') = ''
        THEN 'id_cliente' END,
    CASE WHEN score_credito NOT BETWEEN -2147483648 AND 2147483647
        THEN 'score_credito' END,
    CASE WHEN NOT regexp_matches(telefone, '\d')
        THEN 'telefone' END
) AS bad_columns
FROM clientes
