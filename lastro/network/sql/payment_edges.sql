SELECT id_conta_origem AS payer, id_conta_destino AS payee, count(*) AS n
FROM approved_transfers GROUP BY ALL
