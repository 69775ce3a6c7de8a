SELECT data, year(data)::INTEGER AS ano, quarter(data)::INTEGER AS trimestre,
    month(data)::INTEGER AS mes, day(data)::INTEGER AS dia, isodow(data)::INTEGER AS dia_semana
FROM (
    SELECT unnest(generate_series(min(data), max(data), INTERVAL 1 DAY))::DATE AS data FROM payments
)
