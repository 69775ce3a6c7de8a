WITH dates AS (
    SELECT g.n AS gold_n, g.total AS gold_total, s.n, s.total
    FROM (SELECT data, count(*) AS n, sum(valor) AS total FROM fct_transacoes GROUP BY data) g
    FULL JOIN (SELECT data, count(*) AS n, sum(valor) AS total FROM payments GROUP BY data) s
        USING (data)
)
SELECT 'count_drift' AS check_name, count(*) AS n_violations
FROM dates WHERE gold_n IS DISTINCT FROM n
UNION ALL SELECT 'total_drift', count(*) FROM dates WHERE gold_total IS DISTINCT FROM total
UNION ALL SELECT 'duplicate_key:fct_transacoes', count(id_transacao)
FROM (SELECT id_transacao FROM fct_transacoes GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'null_key:fct_transacoes', count(*) FROM fct_transacoes WHERE id_transacao IS NULL
UNION ALL SELECT 'duplicate_key:dim_cliente', count(id_cliente)
FROM (SELECT id_cliente FROM dim_cliente GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'null_key:dim_cliente', count(*) FROM dim_cliente WHERE id_cliente IS NULL
UNION ALL SELECT 'duplicate_key:dim_conta', count(id_conta)
FROM (SELECT id_conta FROM dim_conta GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'null_key:dim_conta', count(*) FROM dim_conta WHERE id_conta IS NULL
UNION ALL SELECT 'duplicate_key:dim_tempo', count(data)
FROM (SELECT data FROM dim_tempo GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'null_key:dim_tempo', count(*) FROM dim_tempo WHERE data IS NULL
UNION ALL SELECT 'fact_null_conta', count(*) FROM fct_transacoes WHERE id_conta IS NULL
UNION ALL SELECT 'fact_null_cliente', count(*) FROM fct_transacoes WHERE id_cliente IS NULL
UNION ALL SELECT 'fact_orphan_conta', count(id_conta)
FROM fct_transacoes ANTI JOIN dim_conta USING (id_conta)
UNION ALL SELECT 'fact_orphan_cliente', count(id_cliente)
FROM fct_transacoes ANTI JOIN dim_cliente USING (id_cliente)
UNION ALL SELECT 'fact_orphan_data', count(data)
FROM fct_transacoes ANTI JOIN dim_tempo USING (data)
UNION ALL SELECT 'conta_orphan_cliente', count(id_cliente)
FROM dim_conta ANTI JOIN dim_cliente USING (id_cliente)
