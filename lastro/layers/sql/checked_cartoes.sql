-- Each bronze row with the names of its faulty columns, which are empty for a valid one.
SELECT *, concat_ws(',',
    CASE WHEN bandeira NOT IN ('Visa', 'Mastercard', 'Elo', 'Hipercard')
        THEN 'bandeira' END,
    CASE WHEN NOT regexp_full_match(data_emissao, '\d{4}-\d\d-\d\d')
        OR (data_emissao IS NOT NULL AND coalesce(year(TRY_CAST(data_emissao AS DATE)), 0) < 1)
        THEN 'data_emissao' END,
    CASE WHEN NOT regexp_full_match(data_expiracao, '(0[1-9]|1[012])/\d{4}')
        OR data_expiracao LIKE '%0000'
        THEN 'data_expiracao' END,
    CASE WHEN coalesce(trim(id_cartao, ' '), '') = ''
        THEN 'id_cartao' END,
    CASE WHEN limite_disponivel IS NOT NULL AND TRY_CAST(limite_disponivel AS DECIMAL(17, 4)) IS NULL
        THEN 'limite_disponivel' END,
    CASE WHEN limite_total IS NOT NULL AND TRY_CAST(limite_total AS DECIMAL(17, 4)) IS NULL
        THEN 'limite_total' END,
    CASE WHEN modalidade NOT IN ('crédito', 'débito', 'crédito e débito')
        THEN 'modalidade' END,
    CASE WHEN status NOT IN ('ativo', 'bloqueado', 'cancelado')
        THEN 'status' END,
    CASE WHEN NOT regexp_full_match(ultimos_4_digitos, '\d+')
        OR (ultimos_4_digitos IS NOT NULL AND TRY_CAST(ultimos_4_digitos AS INTEGER) IS NULL)
        THEN 'ultimos_4_digitos' END
) AS bad_columns
FROM cartoes
