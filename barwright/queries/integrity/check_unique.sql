SELECT table_name, ticker_id, key_date, model_name, count(*) AS n_rows
FROM (
    SELECT 'ohlcv_daily' AS table_name, ticker_id, dt AS key_date, '' AS model_name FROM ohlcv_daily
    UNION ALL SELECT 'staged_bars', ticker_id, dt, '' FROM staged_bars
    UNION ALL SELECT 'predictions_daily', ticker_id, target_date, model_name FROM predictions_daily
    UNION ALL SELECT 'staged_forecasts', ticker_id, target_date, model_name FROM staged_forecasts
)
WHERE ticker_id IS NOT NULL AND key_date IS NOT NULL AND model_name IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
