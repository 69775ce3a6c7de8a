SELECT * FROM payments WHERE canal = 'cartao' AND status = 1
