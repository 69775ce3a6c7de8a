SELECT lower(trim(chave_pix_destino, ' ')) AS chave, count(DISTINCT id_cliente) AS n_clientes,
    count(DISTINCT id_conta) AS n_contas, count(*) AS n_transacoes,
    max(timestamp_transacao) AS last_used
FROM approved_transfers JOIN silver_contas ON id_conta = id_conta_destino
WHERE id_cliente IS NOT NULL AND chave <> ''
GROUP BY chave HAVING n_clientes >= 2
