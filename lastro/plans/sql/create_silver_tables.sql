WITH profiled AS (
    SELECT 'clientes_cadastrados' AS tabela, unnest([
        ('id_cliente', 'string', count(id_cliente)),
        ('nome_cliente', 'string', count(nome_cliente)),
        ('cpf', 'string', count(cpf)),
        ('data_nascimento', 'date', count(data_nascimento)),
        ('email', 'string', count(email)),
        ('telefone', 'string', count(telefone)),
        ('cidade', 'string', count(cidade)),
        ('estado', 'string', count(estado)),
        ('cep', 'int', count(cep)),
        ('data_cadastro', 'date', count(data_cadastro)),
        ('score_credito', 'int', count(score_credito)),
        ('timestamp_ingestao', 'timestamp_ntz', count(timestamp_ingestao))
    ]) AS profile FROM silver_clientes
    UNION ALL
    SELECT 'contas_clientes' AS tabela, unnest([
        ('id_conta', 'string', count(id_conta)),
        ('id_cliente', 'string', count(id_cliente)),
        ('agencia_conta', 'int', count(agencia_conta)),
        ('numero_conta', 'int', count(numero_conta)),
        ('tipo_conta', 'smallint', count(tipo_conta)),
        ('saldo_inicial', 'decimal(17,4)', count(saldo_inicial)),
        ('cheque_especial_status', 'tinyint', count(cheque_especial_status)),
        ('limite_cheque_especial', 'decimal(17,4)', count(limite_cheque_especial)),
        ('data_abertura', 'date', count(data_abertura)),
        ('status', 'smallint', count(status)),
        ('timestamp_ingestao', 'timestamp_ntz', count(timestamp_ingestao))
    ]) AS profile FROM silver_contas
    UNION ALL
    SELECT 'cartoes_cred_debt' AS tabela, unnest([
        ('id_cartao', 'string', count(id_cartao)),
        ('id_conta', 'string', count(id_conta)),
        ('bandeira', 'smallint', count(bandeira)),
        ('ultimos_4_digitos', 'int', count(ultimos_4_digitos)),
        ('limite_total', 'decimal(17,4)', count(limite_total)),
        ('limite_disponivel', 'decimal(17,4)', count(limite_disponivel)),
        ('data_expiracao', 'date', count(data_expiracao)),
        ('status', 'smallint', count(status)),
        ('modalidade', 'tinyint', count(modalidade)),
        ('data_emissao', 'date', count(data_emissao)),
        ('timestamp_ingestao', 'timestamp_ntz', count(timestamp_ingestao))
    ]) AS profile FROM silver_cartoes
    UNION ALL
    SELECT 'transacoes_cred_debt_pix' AS tabela, unnest([
        ('id_transacao', 'string', count(id_transacao)),
        ('id_cartao', 'string', count(id_cartao)),
        ('id_conta_origem', 'string', count(id_conta_origem)),
        ('id_conta_destino', 'string', count(id_conta_destino)),
        ('chave_pix_destino', 'string', count(chave_pix_destino)),
        ('tipo_chave_pix_destino', 'string', count(tipo_chave_pix_destino)),
        ('descricao_pix', 'string', count(descricao_pix)),
        ('valor_total_transacao', 'decimal(17,4)', count(valor_total_transacao)),
        ('parcelas', 'int', count(parcelas)),
        ('valor_parcela', 'decimal(17,4)', count(valor_parcela)),
        ('estabelecimento', 'string', count(estabelecimento)),
        ('categoria', 'string', count(categoria)),
        ('cidade_estabelecimento', 'string', count(cidade_estabelecimento)),
        ('estado_estabelecimento', 'string', count(estado_estabelecimento)),
        ('modalidade', 'string', count(modalidade)),
        ('status', 'tinyint', count(status)),
        ('timestamp_transacao', 'timestamp_ntz', count(timestamp_transacao)),
        ('data_processamento', 'date', count(data_processamento)),
        ('timestamp_ingestao', 'timestamp_ntz', count(timestamp_ingestao))
    ]) AS profile FROM silver_transacoes
)
SELECT tabela, profile[1] AS column_name, profile[2] AS data_type, true AS has_comment,
    profile[3] AS n_filled
FROM profiled
