WITH owned_cards AS (
    SELECT id_cartao, id_cliente FROM silver_cartoes JOIN silver_contas USING (id_conta)
), activity AS (
    SELECT id_cliente, 'sent' AS kind, valor, data, categoria
    FROM approved_transfers JOIN silver_contas ON id_conta = id_conta_origem
    UNION ALL
    SELECT id_cliente, 'received', valor, data, categoria
    FROM approved_transfers JOIN silver_contas ON id_conta = id_conta_destino
    UNION ALL
    SELECT id_cliente, 'spent', valor, data, categoria
    FROM approved_purchases JOIN owned_cards USING (id_cartao)
)
SELECT c.id_cliente,
    (SELECT count(*) FROM silver_contas a WHERE a.id_cliente = c.id_cliente) AS n_contas,
    (SELECT count(*) FROM owned_cards o WHERE o.id_cliente = c.id_cliente) AS n_cartoes,
    coalesce(sum(valor) FILTER (kind = 'sent'), 0)::DECIMAL(27, 4) AS pix_sent,
    coalesce(sum(valor) FILTER (kind = 'received'), 0)::DECIMAL(27, 4) AS pix_received,
    coalesce(sum(valor) FILTER (kind = 'spent'), 0)::DECIMAL(27, 4) AS card_spend,
    max(data) AS last_activity,
    (
        SELECT s.categoria FROM activity s
        WHERE s.id_cliente = c.id_cliente AND s.categoria IS NOT NULL
        GROUP BY s.categoria ORDER BY sum(s.valor) DESC, s.categoria LIMIT 1
    ) AS top_categoria
FROM silver_clientes c LEFT JOIN activity ON activity.id_cliente = c.id_cliente
GROUP BY c.id_cliente
