WITH old_cards AS (
    SELECT DISTINCT ON (id_cartao) * FROM ranked_cartoes
    WHERE timestamp_ingestao < TIMESTAMP '2024-03-01' ORDER BY place
), old_accounts AS (
    SELECT DISTINCT ON (id_conta) * FROM ranked_contas
    WHERE timestamp_ingestao < TIMESTAMP '2024-03-01' ORDER BY place
), old_facts AS (
    SELECT id_transacao, coalesce(id_conta_origem, c.id_conta) AS id_conta, id_cliente
    FROM payments p
    LEFT JOIN old_cards c USING (id_cartao)
    LEFT JOIN old_accounts a ON a.id_conta = coalesce(id_conta_origem, c.id_conta)
    WHERE p.timestamp_ingestao < TIMESTAMP '2024-03-01'
)
SELECT data, count(*) FILTER (o.id_transacao IS NULL) AS n_added,
    count(o.id_transacao) FILTER (
        o.id_conta IS DISTINCT FROM f.id_conta OR o.id_cliente IS DISTINCT FROM f.id_cliente
    ) AS n_changed,
    count(*) AS n_transacoes, sum(valor)::DECIMAL(27, 4) AS valor_total
FROM fct_transacoes f LEFT JOIN old_facts o ON o.id_transacao = f.id_transacao
GROUP BY data HAVING n_added + n_changed > 0
