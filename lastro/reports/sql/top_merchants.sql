SELECT month_start, categoria,
    (row_number() OVER (
        PARTITION BY month_start, categoria ORDER BY sum(valor) DESC, estabelecimento
    ))::INTEGER AS merchant_rank,
    estabelecimento, sum(valor)::DECIMAL(27, 4) AS valor_total, count(*) AS n_transacoes,
    count(DISTINCT id_cartao) AS n_cartoes
FROM approved_purchases WHERE trim(estabelecimento, ' ') <> ''
GROUP BY month_start, categoria, estabelecimento
QUALIFY merchant_rank <= 10
