WITH per_load AS (
    SELECT * FROM ranked_clientes
    QUALIFY place = min(place) OVER (PARTITION BY id_cliente, timestamp_ingestao)
), cells (id_cliente, changed_at, column_name, new_value) AS (
    SELECT id_cliente, timestamp_ingestao, 'nome_cliente', nome_cliente::VARCHAR
    FROM per_load
    UNION ALL SELECT id_cliente, timestamp_ingestao, 'cpf', cpf::VARCHAR
    FROM per_load
    UNION ALL SELECT id_cliente, timestamp_ingestao, 'data_nascimento', data_nascimento::VARCHAR
    FROM per_load
    UNION ALL SELECT id_cliente, timestamp_ingestao, 'email', email::VARCHAR
    FROM per_load
    UNION ALL SELECT id_cliente, timestamp_ingestao, 'telefone', telefone::VARCHAR
    FROM per_load
    UNION ALL SELECT id_cliente, timestamp_ingestao, 'cidade', cidade::VARCHAR
    FROM per_load
    UNION ALL SELECT id_cliente, timestamp_ingestao, 'estado', estado::VARCHAR
    FROM per_load
    UNION ALL SELECT id_cliente, timestamp_ingestao, 'cep', cep::VARCHAR
    FROM per_load
    UNION ALL SELECT id_cliente, timestamp_ingestao, 'data_cadastro', data_cadastro::VARCHAR
    FROM per_load
    UNION ALL SELECT id_cliente, timestamp_ingestao, 'score_credito', score_credito::VARCHAR
    FROM per_load
)
SELECT id_cliente, changed_at, column_name, lag(new_value) OVER loads AS old_value, new_value
FROM cells
WINDOW loads AS (PARTITION BY id_cliente, column_name ORDER BY changed_at)
QUALIFY row_number() OVER loads > 1 AND old_value IS DISTINCT FROM new_value
