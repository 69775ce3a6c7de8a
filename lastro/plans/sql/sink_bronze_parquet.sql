SELECT * FROM clientes UNION ALL SELECT * FROM landed_clientes
