WITH versions AS (
    SELECT 'clientes_cadastrados' AS tabela, id_cliente AS record_id, NULL::SMALLINT AS status,
        timestamp_ingestao AS loaded, place
    FROM ranked_clientes
    UNION ALL
    SELECT 'contas_clientes', id_conta, status, timestamp_ingestao, place FROM ranked_contas
    UNION ALL
    SELECT 'cartoes_cred_debt', id_cartao, status, timestamp_ingestao, place FROM ranked_cartoes
    UNION ALL
    SELECT 'transacoes_cred_debt_pix', id_transacao, status, timestamp_ingestao, place
    FROM ranked_transacoes
), successors AS (
    SELECT DISTINCT ON (tabela, record_id) * FROM versions
    WHERE loaded::DATE <> DATE '2024-03-01' ORDER BY place
)
SELECT tabela, record_id, if(n.loaded IS NULL, 'removed', 'replaced') AS action,
    o.status AS old_status, o.loaded AS old_ingestao,
    n.status AS new_status, n.loaded AS new_ingestao
FROM versions o LEFT JOIN successors n USING (tabela, record_id)
WHERE o.place = 1 AND o.loaded::DATE = DATE '2024-03-01'
