-- Divides in whole ten-thousandths, as decimal division would go through floating point.
SELECT id_transacao, parcelas,
    CASE WHEN parcelas >= 1 THEN
        sign(valor) * (((abs(valor)::DECIMAL(27, 4) * 10000)::HUGEINT + 50::HUGEINT * parcelas)
            // (100::HUGEINT * parcelas))::DECIMAL(25, 0) * 0.01
    END::DECIMAL(17, 2) AS computed_parcela,
    (valor - parcelas * computed_parcela::DECIMAL(25, 2))::DECIMAL(27, 4) AS remainder,
    (valor_parcela::DECIMAL(27, 4) - computed_parcela)::DECIMAL(27, 4) AS sent_difference
FROM payments WHERE canal = 'cartao'
