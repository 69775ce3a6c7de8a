SELECT id_cliente, nome AS nome_cliente, cpf, TRY_CAST(data_nascimento AS DATE) AS data_nascimento,
    email, regexp_replace(telefone, '\D', '', 'g') AS telefone, cidade, estado,
    TRY_CAST(regexp_replace(cep, '\D', '', 'g') AS INTEGER) AS cep,
    TRY_CAST(data_cadastro AS DATE) AS data_cadastro,
    TRY_CAST(score_credito AS INTEGER) AS score_credito,
    timestamp_ingestao_bronze AS timestamp_ingestao, filename
FROM checked_clientes
WHERE bad_columns = ''
