WITH credit AS (
    SELECT *, parcelas BETWEEN 1 AND 12 AND valor_parcela IS NOT NULL AS has_plan
    FROM approved_purchases WHERE modalidade = 'crédito'
), instalments AS (
    SELECT id_cartao, month_start AS bought, if(has_plan, valor_parcela, valor) AS due,
        unnest(range(if(has_plan, parcelas, 1))) AS age
    FROM credit
)
SELECT id_cartao, (bought + to_months(age::INTEGER))::DATE AS month_start,
    count(*) AS n_instalments, sum(due)::DECIMAL(27, 4) AS valor_due,
    coalesce(sum(due) FILTER (age > 0), 0)::DECIMAL(27, 4) AS valor_carried
FROM instalments GROUP BY ALL
