SELECT id_conta, id_cliente, agencia_conta,
    ['corrente', 'poupança', 'salário'][tipo_conta] AS tipo_conta,
    limite_cheque_especial, data_abertura, ['ativa', 'inativa', 'encerrada'][status] AS status
FROM silver_contas
