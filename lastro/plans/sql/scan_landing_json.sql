SELECT * EXCLUDE (timestamp_ingestao_bronze, origem_arquivo) FROM landed_transacoes_pix
