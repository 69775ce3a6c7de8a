SELECT * EXCLUDE (place) FROM ranked_transacoes WHERE place = 1
