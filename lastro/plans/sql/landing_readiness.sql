SELECT feed AS entidade, count(conteudo) AS n_files,
    coalesce(sum(strlen(conteudo)), 0)::BIGINT AS n_bytes,
    count(conteudo) > 0 AS ready, min(count(conteudo)) OVER () > 0 AS all_ready
FROM unnest(['clientes', 'contas', 'cartoes', 'transacoes_pix', 'transacoes_cartao']) feeds (feed)
LEFT JOIN arquivos_landing a ON a.entidade = feed AND nome_arquivo LIKE '%.json'
GROUP BY feed
