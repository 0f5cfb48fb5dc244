SELECT table_name, ticker_id, count(*) AS n_rows, min(dt) AS first_dt, max(dt) AS last_dt
FROM (
    SELECT 'ohlcv_daily' AS table_name, ticker_id, dt FROM ohlcv_daily
    UNION ALL SELECT 'staged_bars', ticker_id, dt FROM staged_bars
    UNION ALL SELECT 'predictions_daily', ticker_id, dt FROM predictions_daily
    UNION ALL SELECT 'staged_forecasts', ticker_id, dt FROM staged_forecasts
)
ANTI JOIN tickers USING (ticker_id)
WHERE ticker_id IS NOT NULL
GROUP BY table_name, ticker_id
