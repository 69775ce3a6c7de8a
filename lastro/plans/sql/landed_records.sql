SELECT entidade, recebido_em, unnest(records) AS record,
    'data/landing/' || entidade || '/' || nome_arquivo AS filename,
    TIMESTAMP '2024-04-02' AS timestamp_ingestao_bronze, entidade || '_bank_crm' AS origem_arquivo
FROM classified_files
