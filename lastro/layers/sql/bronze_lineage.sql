SELECT * FROM landed_contas
