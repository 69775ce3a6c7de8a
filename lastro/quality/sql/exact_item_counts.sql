-- The true counts of all values, of which approx_heavy_hitters estimates the largest.
WITH items AS (
    SELECT 'id_cartao' AS column_name, id_cartao AS item FROM transacoes_cartao
    UNION ALL SELECT 'estabelecimento', estabelecimento FROM transacoes_cartao
    UNION ALL SELECT 'id_conta_destino', id_conta_destino FROM transacoes_pix
)
SELECT column_name, item, count(*) AS n, sum(count(*)) OVER (PARTITION BY column_name) AS n_total
FROM items WHERE item IS NOT NULL GROUP BY column_name, item
