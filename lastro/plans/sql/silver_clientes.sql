SELECT * EXCLUDE (place) FROM ranked_clientes WHERE place = 1
