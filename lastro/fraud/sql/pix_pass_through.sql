WITH moved AS (
    SELECT *, epoch_us(timestamp_transacao) AS micros FROM approved_transfers
    WHERE id_conta_origem <> id_conta_destino AND valor > 0
)
SELECT o.id_transacao, o.id_conta_origem AS id_conta, i.id_transacao AS incoming_id,
    i.valor AS valor_in, o.valor AS valor_out, o.micros - i.micros AS gap_micros
FROM moved o
JOIN moved i
    ON i.id_conta_destino = o.id_conta_origem AND o.micros - i.micros BETWEEN 1 AND 3600000000
WINDOW latest AS (PARTITION BY o.id_transacao ORDER BY i.micros DESC, i.id_transacao DESC)
QUALIFY row_number() OVER latest = 1 AND valor_out BETWEEN 0.9 * valor_in AND valor_in
