WITH RECURSIVE mutual AS (
    SELECT a.payer, a.payee
    FROM payment_edges a JOIN payment_edges b ON b.payer = a.payee AND b.payee = a.payer
), reach (id_conta, origin) AS (
    SELECT account, account
    FROM (SELECT DISTINCT unnest([payer, payee]) AS account FROM payment_edges)
    UNION
    SELECT payee, origin FROM reach JOIN mutual ON payer = id_conta AND origin < payee
)
SELECT id_conta, min(origin) AS component_id,
    count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reach GROUP BY id_conta
