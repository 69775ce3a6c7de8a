SELECT * EXCLUDE (filename, timestamp_ingestao_bronze, origem_arquivo) FROM transacoes_pix
