SELECT
    record ->> 'id_transacao' AS id_transacao,
    record ->> 'id_cartao' AS id_cartao,
    TRY_CAST(record ->> 'valor_total' AS DOUBLE) AS valor_total,
    CASE WHEN TRY_CAST(record ->> 'parcelas' AS DOUBLE) % 1 = 0
        THEN TRY_CAST(record ->> 'parcelas' AS BIGINT) END AS parcelas,
    TRY_CAST(record ->> 'valor_parcela' AS DOUBLE) AS valor_parcela,
    record ->> 'estabelecimento' AS estabelecimento,
    record ->> 'categoria' AS categoria,
    record ->> 'cidade_estabelecimento' AS cidade_estabelecimento,
    record ->> 'estado_estabelecimento' AS estado_estabelecimento,
    record ->> 'modalidade' AS modalidade,
    record ->> 'status' AS status,
    record ->> 'timestamp' AS "timestamp",
    record ->> 'data_processamento' AS data_processamento,
    filename, timestamp_ingestao_bronze, origem_arquivo
FROM landed_records WHERE entidade = 'transacoes_cartao'
