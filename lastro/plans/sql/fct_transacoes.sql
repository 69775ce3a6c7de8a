SELECT id_transacao, canal, coalesce(id_conta_origem, c.id_conta) AS id_conta, id_cliente,
    data, p.status, valor
FROM payments p
LEFT JOIN silver_cartoes c USING (id_cartao)
LEFT JOIN silver_contas a ON a.id_conta = coalesce(id_conta_origem, c.id_conta)
