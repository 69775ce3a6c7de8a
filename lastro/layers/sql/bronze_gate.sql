SELECT *, n_rows > 0 AS has_rows, min(n_rows) OVER () > 0 AS all_ok FROM entity_row_counts
