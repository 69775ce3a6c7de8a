-- Each bronze row with the names of its faulty columns, which are empty for a valid one.
SELECT *, concat_ws(',',
    CASE WHEN NOT regexp_full_match(agencia, '\d+')
        OR (agencia IS NOT NULL AND TRY_CAST(agencia AS INTEGER) IS NULL)
        THEN 'agencia' END,
    CASE WHEN NOT regexp_full_match(data_abertura, '\d{4}-\d\d-\d\d')
        OR (data_abertura IS NOT NULL AND coalesce(year(TRY_CAST(data_abertura AS DATE)), 0) < 1)
        THEN 'data_abertura' END,
    CASE WHEN coalesce(trim(id_conta, ' '), '') = ''
        THEN 'id_conta' END,
    CASE WHEN limite_cheque_especial NOT BETWEEN -9999999999999 AND 9999999999999
        THEN 'limite_cheque_especial' END,
    CASE WHEN numero_conta IS NOT NULL
        AND TRY_CAST(regexp_replace(numero_conta, '\D', '', 'g') AS INTEGER) IS NULL
        THEN 'numero_conta' END,
    CASE WHEN saldo_inicial IS NOT NULL AND TRY_CAST(saldo_inicial AS DECIMAL(17, 4)) IS NULL
        THEN 'saldo_inicial' END,
    CASE WHEN status NOT IN ('ativa', 'inativa', 'encerrada')
        THEN 'status' END,
    CASE WHEN tipo_conta NOT IN ('corrente', 'poupança', 'salário')
        THEN 'tipo_conta' END
) AS bad_columns
FROM contas
