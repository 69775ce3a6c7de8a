SELECT * FROM transacoes_cartao
