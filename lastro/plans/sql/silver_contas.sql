SELECT * EXCLUDE (place) FROM ranked_contas WHERE place = 1
