SELECT
    record ->> 'id_transacao' AS id_transacao,
    record ->> 'id_conta_origem' AS id_conta_origem,
    record ->> 'id_conta_destino' AS id_conta_destino,
    TRY_CAST(record ->> 'valor' AS DOUBLE) AS valor,
    record ->> 'chave_pix_destino' AS chave_pix_destino,
    record ->> 'tipo_chave' AS tipo_chave,
    record ->> 'descricao' AS descricao,
    record ->> 'status' AS status,
    record ->> 'timestamp' AS "timestamp",
    record ->> 'data_processamento' AS data_processamento,
    filename, timestamp_ingestao_bronze, origem_arquivo
FROM landed_records WHERE entidade = 'transacoes_pix'
