WITH ends AS (
    SELECT *, place = 1 AS is_stored, place = max(place) OVER (PARTITION BY id_transacao) AS is_latest
    FROM ranked_transacoes
)
SELECT data_processamento AS data, CASE WHEN id_cartao IS NULL THEN 'pix' ELSE 'cartao' END AS canal,
    count(*) FILTER (is_stored) AS n_stored, count(*) FILTER (is_latest) AS n_latest,
    coalesce(sum(valor_total_transacao) FILTER (is_stored), 0)::DECIMAL(27, 4) AS valor_stored,
    coalesce(sum(valor_total_transacao) FILTER (is_latest), 0)::DECIMAL(27, 4) AS valor_latest,
    (valor_latest - valor_stored)::DECIMAL(27, 4) AS valor_difference
FROM ends
WHERE status = 1 AND (is_stored OR is_latest)
GROUP BY data, canal
