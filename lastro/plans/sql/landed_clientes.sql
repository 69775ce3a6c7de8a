SELECT
    record ->> 'id_cliente' AS id_cliente,
    record ->> 'nome' AS nome,
    record ->> 'cpf' AS cpf,
    record ->> 'data_nascimento' AS data_nascimento,
    record ->> 'email' AS email,
    record ->> 'telefone' AS telefone,
    record ->> 'cidade' AS cidade,
    record ->> 'estado' AS estado,
    record ->> 'cep' AS cep,
    record ->> 'data_cadastro' AS data_cadastro,
    CASE WHEN TRY_CAST(record ->> 'score_credito' AS DOUBLE) % 1 = 0
        THEN TRY_CAST(record ->> 'score_credito' AS BIGINT) END AS score_credito,
    filename, timestamp_ingestao_bronze, origem_arquivo
FROM landed_records WHERE entidade = 'clientes'
