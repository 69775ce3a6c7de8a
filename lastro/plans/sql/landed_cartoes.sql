SELECT
    record ->> 'id_cartao' AS id_cartao,
    record ->> 'id_conta' AS id_conta,
    record ->> 'bandeira' AS bandeira,
    record ->> 'ultimos_4_digitos' AS ultimos_4_digitos,
    CASE WHEN TRY_CAST(record ->> 'limite_total' AS DOUBLE) % 1 = 0
        THEN TRY_CAST(record ->> 'limite_total' AS BIGINT) END AS limite_total,
    TRY_CAST(record ->> 'limite_disponivel' AS DOUBLE) AS limite_disponivel,
    record ->> 'data_expiracao' AS data_expiracao,
    record ->> 'status' AS status,
    record ->> 'modalidade' AS modalidade,
    record ->> 'data_emissao' AS data_emissao,
    filename, timestamp_ingestao_bronze, origem_arquivo
FROM landed_records WHERE entidade = 'cartoes'
