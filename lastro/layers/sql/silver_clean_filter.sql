SELECT * EXCLUDE (bad_columns) FROM checked_transacoes_cartao WHERE bad_columns = ''
