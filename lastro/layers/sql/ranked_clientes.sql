-- Each valid version with its place among its key's; silver keeps place 1.
SELECT * EXCLUDE (filename), row_number() OVER (
    PARTITION BY id_cliente
    ORDER BY
        timestamp_ingestao DESC, filename DESC, nome_cliente DESC, cpf DESC,
        data_nascimento DESC, email DESC, telefone DESC, cidade DESC, estado DESC, cep DESC,
        data_cadastro DESC, score_credito DESC
) AS place
FROM conform_clientes
