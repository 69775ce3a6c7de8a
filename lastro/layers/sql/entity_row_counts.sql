SELECT 'clientes' AS entidade, count(*) AS n_rows FROM clientes
UNION ALL
SELECT 'contas' AS entidade, count(*) AS n_rows FROM contas
UNION ALL
SELECT 'cartoes' AS entidade, count(*) AS n_rows FROM cartoes
UNION ALL
SELECT 'transacoes_pix' AS entidade, count(*) AS n_rows FROM transacoes_pix
UNION ALL
SELECT 'transacoes_cartao' AS entidade, count(*) AS n_rows FROM transacoes_cartao
