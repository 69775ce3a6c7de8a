WITH homes AS (
    SELECT id_conta, estado FROM silver_contas JOIN silver_clientes USING (id_cliente)
), flows AS (
    SELECT o.estado AS estado_origem, d.estado AS estado_destino, count(*) AS n_transacoes,
        sum(valor)::DECIMAL(27, 4) AS valor_total
    FROM approved_transfers
    LEFT JOIN homes o ON o.id_conta = id_conta_origem
    LEFT JOIN homes d ON d.id_conta = id_conta_destino
    GROUP BY ALL
)
SELECT f.*, (f.valor_total - coalesce(back.valor_total, 0))::DECIMAL(27, 4) AS net_valor
FROM flows f
LEFT JOIN flows back ON back.estado_origem IS NOT DISTINCT FROM f.estado_destino
    AND back.estado_destino IS NOT DISTINCT FROM f.estado_origem
