SELECT r.id_transacao AS refund_id, o.id_transacao AS original_id, r.valor,
    epoch_us(r.timestamp_transacao) - epoch_us(o.timestamp_transacao) AS gap_micros
FROM approved_transfers r
JOIN approved_transfers o ON o.id_conta_origem = r.id_conta_destino
    AND o.id_conta_destino = r.id_conta_origem AND o.valor = r.valor
WHERE r.descricao_pix = 'Reembolso' AND o.timestamp_transacao < r.timestamp_transacao
    AND o.timestamp_transacao >= r.timestamp_transacao - INTERVAL 168 HOURS
