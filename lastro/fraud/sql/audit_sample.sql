SELECT id_transacao, data, canal, status, valor, count(*) OVER stratum AS stratum_size,
    stratum_size / least(stratum_size, 20) AS weight
FROM payments
WINDOW stratum AS (PARTITION BY data, canal, status)
QUALIFY row_number() OVER (stratum ORDER BY sha256('42:' || id_transacao)) <= 20
