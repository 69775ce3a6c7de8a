SELECT entidade, nome_arquivo, recebido_em, strlen(conteudo) AS n_bytes,
    first(nome_arquivo) OVER (
        PARTITION BY entidade, conteudo ORDER BY recebido_em, nome_arquivo
    ) AS original
FROM arquivos_landing JOIN classified_files USING (entidade, nome_arquivo, recebido_em)
WHERE outcome <> 'left'
QUALIFY nome_arquivo <> original
