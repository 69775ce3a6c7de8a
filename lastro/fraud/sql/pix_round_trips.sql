WITH leg AS (
    SELECT data, id_conta_origem AS payer, id_conta_destino AS payee, count(*) AS n,
        sum(valor)::DECIMAL(27, 4) AS worth
    FROM approved_transfers GROUP BY ALL
)
SELECT a.data, a.payer AS conta_a, b.payer AS conta_b, c.payer AS conta_c,
    a.n + b.n + c.n AS n_transacoes, least(a.worth, b.worth, c.worth) AS least_leg
FROM leg a
JOIN leg b ON b.data = a.data AND b.payer = a.payee
JOIN leg c ON c.data = a.data AND c.payer = b.payee AND c.payee = a.payer
WHERE a.payer < b.payer AND a.payer < c.payer AND b.payer <> c.payer
