WITH mentions AS (
    SELECT 'clientes' AS entidade, id_cliente AS record_id, timestamp_ingestao FROM conform_contas
    UNION ALL SELECT 'contas', id_conta, timestamp_ingestao FROM conform_cartoes
    UNION ALL SELECT 'contas', id_conta_origem, timestamp_ingestao FROM conform_transacoes
    UNION ALL SELECT 'contas', id_conta_destino, timestamp_ingestao FROM conform_transacoes
    UNION ALL SELECT 'cartoes', id_cartao, timestamp_ingestao FROM conform_transacoes
), arrivals AS (
    SELECT 'clientes' AS entidade, id_cliente AS record_id, min(timestamp_ingestao) AS arrived
    FROM conform_clientes GROUP BY ALL
    UNION ALL SELECT 'contas', id_conta, min(timestamp_ingestao) FROM conform_contas GROUP BY ALL
    UNION ALL SELECT 'cartoes', id_cartao, min(timestamp_ingestao) FROM conform_cartoes GROUP BY ALL
)
SELECT entidade, record_id, count(*) AS n_early_rows, min(timestamp_ingestao) AS first_named, arrived
FROM mentions LEFT JOIN arrivals USING (entidade, record_id)
WHERE record_id IS NOT NULL AND (arrived IS NULL OR arrived > timestamp_ingestao)
GROUP BY ALL
