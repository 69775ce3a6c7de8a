WITH cards AS (
    SELECT DISTINCT ON (id_cartao, timestamp_ingestao) * FROM ranked_cartoes ORDER BY place
), accounts AS (
    SELECT DISTINCT ON (id_conta, timestamp_ingestao) * FROM ranked_contas ORDER BY place
), booked AS (
    SELECT p.*, coalesce(id_conta_origem, c.id_conta) AS id_conta
    FROM payments p
    ASOF LEFT JOIN cards c
        ON c.id_cartao = p.id_cartao AND c.timestamp_ingestao <= p.timestamp_transacao
)
SELECT id_transacao, canal, b.id_conta, id_cliente, data, b.status, valor
FROM booked b
ASOF LEFT JOIN accounts a
    ON a.id_conta = b.id_conta AND a.timestamp_ingestao <= b.timestamp_transacao
