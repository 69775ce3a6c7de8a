-- Each waiting file with what a load does with it and, if it is sound, its records.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(conteudo) THEN conteudo ELSE 'null' END::JSON AS document
    FROM arquivos_landing
)
SELECT nome_arquivo, entidade, recebido_em,
    CASE
        WHEN entidade NOT IN ('clientes', 'contas', 'cartoes', 'transacoes_pix', 'transacoes_cartao')
            OR nome_arquivo NOT LIKE '%.json' THEN 'left'
        WHEN json_type(document) = 'ARRAY'
            AND list_has_all(['OBJECT'], json_type(document, '$[*]')) THEN 'archived'
        ELSE 'quarantined'
    END AS outcome,
    CASE outcome WHEN 'archived' THEN json_extract(document, '$[*]') ELSE [] END AS records
FROM parsed
