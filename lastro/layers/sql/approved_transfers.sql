SELECT * FROM payments WHERE canal = 'pix' AND status = 1
