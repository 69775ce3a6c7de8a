-- Each bronze row with the names of its faulty columns, which are empty for a valid one.
SELECT *, concat_ws(',',
    CASE WHEN NOT regexp_full_match(data_processamento, '\d{4}-\d\d-\d\d')
        OR coalesce(year(TRY_CAST(data_processamento AS DATE)), 0) < 1
        THEN 'data_processamento' END,
    CASE WHEN coalesce(trim(id_cartao, ' '), '') = ''
        THEN 'id_cartao' END,
    CASE WHEN coalesce(trim(id_transacao, ' '), '') = ''
        THEN 'id_transacao' END,
    CASE WHEN parcelas NOT BETWEEN -2147483648 AND 2147483647
        THEN 'parcelas' END,
    CASE WHEN coalesce(status, '') NOT IN ('aprovada', 'recusada', 'pendente', 'estornada')
        THEN 'status' END,
    CASE WHEN NOT regexp_full_match("timestamp",
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        OR coalesce(year(TRY_CAST("timestamp" AS TIMESTAMP)), 0) < 1
        THEN 'timestamp' END,
    CASE WHEN valor_parcela IS NOT NULL AND TRY_CAST(valor_parcela AS DECIMAL(17, 4)) IS NULL
        THEN 'valor_parcela' END,
    CASE WHEN TRY_CAST(valor_total AS DECIMAL(17, 4)) IS NULL
        THEN 'valor_total' END
) AS bad_columns
FROM transacoes_cartao
