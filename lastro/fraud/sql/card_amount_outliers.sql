WITH usual AS (
    SELECT id_cartao, count(*) AS n_purchases,
        list(valor ORDER BY valor)[(count(*) + 3) // 4] AS q1,
        list(valor ORDER BY valor)[(3 * count(*) + 3) // 4] AS q3
    FROM approved_purchases GROUP BY id_cartao
)
SELECT id_transacao, id_cartao, valor, q1, q3, n_purchases
FROM approved_purchases JOIN usual USING (id_cartao)
WHERE n_purchases >= 10 AND valor > q3 + 3 * (q3 - q1)
