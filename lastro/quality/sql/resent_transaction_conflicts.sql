SELECT id_transacao, count(*) AS n_versions,
    arg_min(status, place) AS stored_status, arg_min(valor_total_transacao, place) AS stored_valor,
    arg_max(status, place) AS latest_status, arg_max(valor_total_transacao, place) AS latest_valor,
    max(timestamp_ingestao) AS latest_ingestao
FROM ranked_transacoes
GROUP BY id_transacao HAVING stored_status <> latest_status OR stored_valor <> latest_valor
