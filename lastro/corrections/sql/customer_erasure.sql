WITH gone AS (
    SELECT id_cliente FROM silver_contas SEMI JOIN silver_clientes USING (id_cliente)
    GROUP BY ALL HAVING bool_and(status IS NOT DISTINCT FROM 3)
), raw AS (
    SELECT id_cliente, bad_columns, list_count([
        nome, cpf, data_nascimento, email, telefone, cidade, estado, cep, data_cadastro,
        score_credito::VARCHAR
    ]) AS n
    FROM checked_clientes
    UNION ALL
    SELECT id_cliente, bad_columns, list_count([chave_pix_destino])
    FROM checked_transacoes_pix JOIN silver_contas ON id_conta = id_conta_destino
), filled AS (
    SELECT id_cliente, 'bronze' AS layer, n FROM raw
    UNION ALL
    SELECT id_cliente, 'quarantine', n FROM raw WHERE bad_columns <> ''
    UNION ALL
    -- The id and the load time are always filled, and stay.
    SELECT id_cliente, 'silver', list_count([UNPACK(COLUMNS(*)::VARCHAR)]) - 2 FROM silver_clientes
    UNION ALL
    SELECT id_cliente, 'silver', list_count([chave_pix_destino])
    FROM silver_transacoes JOIN silver_contas ON id_conta = id_conta_destino
    UNION ALL
    SELECT id_cliente, 'gold', list_count([UNPACK(COLUMNS(*)::VARCHAR)]) - 1 FROM dim_cliente
    UNION ALL
    SELECT id_cliente, unnest(['bronze', 'quarantine', 'silver', 'gold']), 0 FROM gone
)
SELECT id_cliente, layer, count(*) FILTER (n > 0) AS n_rows, sum(n)::BIGINT AS n_values
FROM filled SEMI JOIN gone USING (id_cliente)
GROUP BY ALL
