-- The stream must end where one batch over all loads would.
SELECT * FROM gold_daily_summary
