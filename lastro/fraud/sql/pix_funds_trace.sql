WITH RECURSIVE trail (id_conta, hops, arrival) AS (
    SELECT id_conta, 0, TIMESTAMP '-infinity' FROM silver_contas WHERE status = 3
    UNION
    SELECT id_conta_destino, hops + 1, timestamp_transacao
    FROM trail
    JOIN approved_transfers ON id_conta_origem = id_conta AND timestamp_transacao > arrival
    WHERE hops < 5
)
SELECT id_conta, min(hops) AS min_hops, min(arrival) AS earliest_arrival
FROM trail GROUP BY id_conta HAVING min_hops > 0
