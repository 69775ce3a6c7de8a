SELECT
    record ->> 'id_conta' AS id_conta,
    record ->> 'id_cliente' AS id_cliente,
    record ->> 'agencia' AS agencia,
    record ->> 'numero_conta' AS numero_conta,
    record ->> 'tipo_conta' AS tipo_conta,
    TRY_CAST(record ->> 'saldo_inicial' AS DOUBLE) AS saldo_inicial,
    CASE WHEN TRY_CAST(record ->> 'limite_cheque_especial' AS DOUBLE) % 1 = 0
        THEN TRY_CAST(record ->> 'limite_cheque_especial' AS BIGINT) END AS limite_cheque_especial,
    record ->> 'data_abertura' AS data_abertura,
    record ->> 'status' AS status,
    filename, timestamp_ingestao_bronze, origem_arquivo
FROM landed_records WHERE entidade = 'contas'
