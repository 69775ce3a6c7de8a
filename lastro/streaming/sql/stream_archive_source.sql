SELECT nome_arquivo, entidade, outcome, len(records) AS n_rows FROM classified_files
