SELECT id_transacao, p.id_cartao, v.timestamp_ingestao AS version_ingestao,
    v.status AS card_status, limite_total,
    coalesce(p.status = 1 AND (v.status IN (2, 3) OR data_expiracao < timestamp_transacao::DATE),
        false) AS approved_unusable
FROM payments p
LEFT JOIN ranked_cartoes v
    ON v.id_cartao = p.id_cartao AND v.timestamp_ingestao <= timestamp_transacao
WHERE canal = 'cartao'
QUALIFY row_number() OVER (PARTITION BY id_transacao ORDER BY place) = 1
