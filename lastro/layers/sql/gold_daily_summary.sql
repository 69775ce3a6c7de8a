SELECT data, canal, count(*) AS n_transacoes, sum(valor)::DECIMAL(27, 4) AS valor_total
FROM payments WHERE status = 1 GROUP BY data, canal
