-- Each valid version with its place among its key's; silver keeps place 1.
SELECT * EXCLUDE (filename), row_number() OVER (
    PARTITION BY id_cartao
    ORDER BY
        timestamp_ingestao DESC, filename DESC, id_conta DESC, bandeira DESC,
        ultimos_4_digitos DESC, limite_total DESC, limite_disponivel DESC,
        data_expiracao DESC, status DESC, modalidade DESC, data_emissao DESC
) AS place
FROM conform_cartoes
