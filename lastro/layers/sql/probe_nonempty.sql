SELECT entidade, n_rows > 0 AS has_rows FROM entity_row_counts
