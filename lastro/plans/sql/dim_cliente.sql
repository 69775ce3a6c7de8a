SELECT id_cliente, nome_cliente, data_nascimento, cidade, estado, data_cadastro, score_credito
FROM silver_clientes
