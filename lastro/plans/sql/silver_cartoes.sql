SELECT * EXCLUDE (place) FROM ranked_cartoes WHERE place = 1
