SELECT * FROM transacoes_pix
