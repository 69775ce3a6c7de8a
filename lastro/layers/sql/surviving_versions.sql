(SELECT DISTINCT ON (id_cliente) 'clientes_cadastrados' AS tabela, id_cliente AS record_id,
    timestamp_ingestao, filename
FROM conform_clientes
ORDER BY timestamp_ingestao DESC, filename DESC)
UNION ALL
(SELECT DISTINCT ON (id_conta) 'contas_clientes' AS tabela, id_conta AS record_id,
    timestamp_ingestao, filename
FROM conform_contas
ORDER BY timestamp_ingestao DESC, filename DESC)
UNION ALL
(SELECT DISTINCT ON (id_cartao) 'cartoes_cred_debt' AS tabela, id_cartao AS record_id,
    timestamp_ingestao, filename
FROM conform_cartoes
ORDER BY timestamp_ingestao DESC, filename DESC)
UNION ALL
(SELECT DISTINCT ON (id_transacao) 'transacoes_cred_debt_pix' AS tabela, id_transacao AS record_id,
    timestamp_ingestao, filename
FROM conform_transacoes
ORDER BY timestamp_ingestao, filename)
