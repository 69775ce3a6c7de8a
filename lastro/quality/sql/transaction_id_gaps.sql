WITH seen (entidade, id_day, counter) AS (
    SELECT 'transacoes_pix', id_transacao[4:11], TRY_CAST(id_transacao[12:] AS BIGINT)
    FROM transacoes_pix WHERE regexp_full_match(id_transacao, 'PIX\d{14,26}')
    UNION
    SELECT 'transacoes_cartao', id_transacao[5:12], TRY_CAST(id_transacao[13:] AS BIGINT)
    FROM transacoes_cartao WHERE regexp_full_match(id_transacao, 'CARD\d{14,26}')
)
SELECT entidade, id_day,
    lag(counter, 1, 0) OVER (PARTITION BY entidade, id_day ORDER BY counter) + 1 AS first_missing,
    counter - 1 AS last_missing, counter - first_missing AS n_missing
FROM seen QUALIFY n_missing > 0
