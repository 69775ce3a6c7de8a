WITH outcomes AS (
    SELECT 'clientes_cadastrados' AS tabela, place, timestamp_ingestao FROM ranked_clientes
    UNION ALL
    SELECT 'contas_clientes' AS tabela, place, timestamp_ingestao FROM ranked_contas
    UNION ALL
    SELECT 'cartoes_cred_debt' AS tabela, place, timestamp_ingestao FROM ranked_cartoes
    UNION ALL
    SELECT 'transacoes_cred_debt_pix' AS tabela, place, timestamp_ingestao FROM ranked_transacoes
    UNION ALL
    SELECT 'clientes_cadastrados', NULL, NULL FROM checked_clientes
    WHERE bad_columns <> ''
    UNION ALL
    SELECT 'contas_clientes', NULL, NULL FROM checked_contas
    WHERE bad_columns <> ''
    UNION ALL
    SELECT 'cartoes_cred_debt', NULL, NULL FROM checked_cartoes
    WHERE bad_columns <> ''
    UNION ALL
    SELECT 'transacoes_cred_debt_pix', NULL, NULL FROM checked_transacoes_pix
    WHERE bad_columns <> ''
    UNION ALL
    SELECT 'transacoes_cred_debt_pix', NULL, NULL FROM checked_transacoes_cartao
    WHERE bad_columns <> ''
)
SELECT tabela, count(*) AS n_read, count(*) FILTER (place IS NULL) AS n_rejected,
    count(*) FILTER (place > 1) AS n_superseded, count(*) FILTER (place = 1) AS n_stored,
    max(timestamp_ingestao) FILTER (place = 1) AS last_ingestao
FROM outcomes GROUP BY tabela
