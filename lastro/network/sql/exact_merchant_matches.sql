-- All the pairs that merchant_name_matches searches for.
WITH forms AS (
    SELECT DISTINCT estabelecimento AS name,
        regexp_replace(lower(strip_accents(estabelecimento)), '[^a-z0-9]', '', 'g') AS form
    FROM transacoes_cartao
), grams AS (
    SELECT name, gram, count(*) OVER (PARTITION BY name) AS size
    FROM (
        SELECT DISTINCT name, substr(form, unnest(range(1, length(form) - 1)), 3) AS gram FROM forms
    )
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b ON a.gram = b.gram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size HAVING similarity >= 0.8
