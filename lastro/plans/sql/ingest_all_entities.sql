SELECT 'clientes' AS entidade, count(*) AS n_rows FROM landed_clientes
UNION ALL
SELECT 'contas' AS entidade, count(*) AS n_rows FROM landed_contas
UNION ALL
SELECT 'cartoes' AS entidade, count(*) AS n_rows FROM landed_cartoes
UNION ALL
SELECT 'transacoes_pix' AS entidade, count(*) AS n_rows FROM landed_transacoes_pix
UNION ALL
SELECT 'transacoes_cartao' AS entidade, count(*) AS n_rows FROM landed_transacoes_cartao
