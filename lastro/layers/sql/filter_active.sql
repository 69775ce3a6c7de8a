SELECT 'contas' AS entidade, id_conta AS record_id, id_cliente AS parent_id
FROM silver_contas WHERE status = 1
UNION ALL
SELECT 'cartoes', id_cartao, id_conta FROM silver_cartoes WHERE status = 1
