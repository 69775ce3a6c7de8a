SELECT id_transacao, id_conta_destino,
    CASE WHEN owner_found AND tipo_chave_pix_destino IN ('CPF', 'email', 'telefone')
        THEN tipo_chave_pix_destino ELSE 'aleatoria' END AS key_source,
    CASE key_source WHEN 'CPF' THEN cpf WHEN 'email' THEN email WHEN 'telefone' THEN telefone
        END AS owner_key,
    CASE key_source WHEN 'aleatoria' THEN md5('42:pix:key:' || id_transacao)::UUID::VARCHAR
        END AS random_key
FROM payments LEFT JOIN account_owner_lookup ON id_conta = id_conta_destino
WHERE canal = 'pix'
