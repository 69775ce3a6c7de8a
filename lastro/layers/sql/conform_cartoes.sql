SELECT id_cartao, id_conta,
    list_position(['Visa', 'Mastercard', 'Elo', 'Hipercard'], bandeira)::SMALLINT AS bandeira,
    TRY_CAST(ultimos_4_digitos AS INTEGER) AS ultimos_4_digitos,
    TRY_CAST(limite_total AS DECIMAL(17, 4)) AS limite_total,
    TRY_CAST(limite_disponivel::VARCHAR AS DECIMAL(17, 4)) AS limite_disponivel,
    last_day(try_strptime(data_expiracao, '%m/%Y')) AS data_expiracao,
    list_position(['ativo', 'bloqueado', 'cancelado'], status)::SMALLINT AS status,
    list_position(['crédito', 'débito', 'crédito e débito'], modalidade)::TINYINT AS modalidade,
    TRY_CAST(data_emissao AS DATE) AS data_emissao,
    timestamp_ingestao_bronze AS timestamp_ingestao, filename
FROM checked_cartoes
WHERE bad_columns = ''
