-- Each valid version with its place among its key's; silver keeps place 1.
SELECT * EXCLUDE (filename), row_number() OVER (
    PARTITION BY id_transacao
    ORDER BY
        timestamp_ingestao NULLS FIRST, filename NULLS FIRST, id_cartao NULLS FIRST,
        id_conta_origem NULLS FIRST, id_conta_destino NULLS FIRST,
        chave_pix_destino NULLS FIRST, tipo_chave_pix_destino NULLS FIRST,
        descricao_pix NULLS FIRST, valor_total_transacao NULLS FIRST, parcelas NULLS FIRST,
        valor_parcela NULLS FIRST, estabelecimento NULLS FIRST, categoria NULLS FIRST,
        cidade_estabelecimento NULLS FIRST, estado_estabelecimento NULLS FIRST,
        modalidade NULLS FIRST, status NULLS FIRST, timestamp_transacao NULLS FIRST,
        data_processamento NULLS FIRST
) AS place
FROM conform_transacoes
