SELECT id_conta, id_cliente, TRY_CAST(agencia AS INTEGER) AS agencia_conta,
    TRY_CAST(regexp_replace(numero_conta, '\D', '', 'g') AS INTEGER) AS numero_conta,
    list_position(['corrente', 'poupança', 'salário'], tipo_conta)::SMALLINT AS tipo_conta,
    TRY_CAST(saldo_inicial::VARCHAR AS DECIMAL(17, 4)) AS saldo_inicial,
    coalesce(limite_cheque_especial > 0, false)::TINYINT AS cheque_especial_status,
    TRY_CAST(limite_cheque_especial AS DECIMAL(17, 4)) AS limite_cheque_especial,
    TRY_CAST(data_abertura AS DATE) AS data_abertura,
    list_position(['ativa', 'inativa', 'encerrada'], status)::SMALLINT AS status,
    timestamp_ingestao_bronze AS timestamp_ingestao, filename
FROM checked_contas
WHERE bad_columns = ''
