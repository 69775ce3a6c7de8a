WITH RECURSIVE shares AS (
    SELECT payer, payee, n / sum(n) OVER (PARTITION BY payer) AS part
    FROM payment_edges WHERE payer <> payee
), accounts AS (
    SELECT id_conta, count(*) OVER () AS n, id_conta NOT IN (SELECT payer FROM shares) AS is_sink
    FROM (SELECT DISTINCT unnest([payer, payee]) AS id_conta FROM shares)
), ranks (step, id_conta, n, is_sink, score) AS (
    SELECT 0, id_conta, n, is_sink, 1 / n FROM accounts
    UNION ALL
    SELECT step + 1, id_conta, n, is_sink,
        0.15::DOUBLE / n + 0.85 * (coalesce(received, 0) + sum(if(is_sink, score, 0)) OVER () / n)
    FROM ranks
    LEFT JOIN (
        SELECT payee, sum(score * part) AS received
        FROM ranks JOIN shares ON payer = id_conta GROUP BY payee
    ) ON payee = id_conta
    WHERE step < 20
)
SELECT id_conta, score FROM ranks WHERE step = 20
