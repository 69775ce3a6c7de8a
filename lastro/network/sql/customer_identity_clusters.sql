WITH RECURSIVE details AS (
    SELECT id_cliente, unnest([1, 2, 3]) AS kind,
        unnest([regexp_replace(cpf, '\D', '', 'g'), lower(trim(email, ' ')), right(telefone, 11)])
            AS detail
    FROM silver_clientes
), links AS (
    SELECT a.id_cliente AS one, b.id_cliente AS other
    FROM details a JOIN details b USING (kind, detail) WHERE detail <> ''
), reach (id_cliente, origin) AS (
    SELECT id_cliente, id_cliente FROM silver_clientes
    UNION
    SELECT other, origin FROM reach JOIN links ON one = id_cliente
)
SELECT id_cliente, min(origin) AS person_id,
    count(*) OVER (PARTITION BY min(origin)) AS n_registrations
FROM reach GROUP BY id_cliente
