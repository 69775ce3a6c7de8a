SELECT * FROM merge_accounting WHERE (SELECT min(n_rows) > 0 FROM entity_row_counts)
