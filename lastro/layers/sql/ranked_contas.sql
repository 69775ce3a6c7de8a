-- Each valid version with its place among its key's; silver keeps place 1.
SELECT * EXCLUDE (filename), row_number() OVER (
    PARTITION BY id_conta
    ORDER BY
        timestamp_ingestao DESC, filename DESC, id_cliente DESC, agencia_conta DESC,
        numero_conta DESC, tipo_conta DESC, saldo_inicial DESC, cheque_especial_status DESC,
        limite_cheque_especial DESC, data_abertura DESC, status DESC
) AS place
FROM conform_contas
