WITH moves AS (
    SELECT id_transacao, 'debit' AS direction, id_conta_origem AS id_conta, timestamp_transacao,
        data, -valor AS amount
    FROM approved_transfers
    UNION ALL
    SELECT id_transacao, 'credit', id_conta_destino, timestamp_transacao, data, valor
    FROM approved_transfers
    UNION ALL
    SELECT id_transacao, 'debit', id_conta, timestamp_transacao, data, -valor
    FROM approved_purchases p JOIN silver_cartoes USING (id_cartao) WHERE p.modalidade = 'débito'
)
SELECT moves.*, (coalesce(saldo_inicial, 0) + sum(amount) OVER (
    PARTITION BY id_conta ORDER BY timestamp_transacao, id_transacao, direction = 'debit'
))::DECIMAL(27, 4) AS balance
FROM moves JOIN silver_contas USING (id_conta)
