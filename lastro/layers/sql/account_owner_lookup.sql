SELECT id_conta, a.id_cliente, c.id_cliente IS NOT NULL AS owner_found,
    nome_cliente, cpf, email, telefone
FROM silver_contas a LEFT JOIN silver_clientes c ON a.id_cliente = c.id_cliente
