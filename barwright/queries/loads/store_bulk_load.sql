SELECT 'ohlcv_daily' AS table_name, 10 AS n_columns, count(*) AS n_rows,
    count(DISTINCT ticker_id) AS n_tickers, min(dt) AS first_dt, max(dt) AS last_dt
FROM ohlcv_daily
UNION ALL
SELECT 'predictions_daily', 8, count(*), count(DISTINCT ticker_id), min(dt), max(dt)
FROM predictions_daily
UNION ALL
SELECT 'tickers', 5, count(*), count(DISTINCT ticker_id), NULL, NULL FROM tickers
UNION ALL
SELECT 'training_dataset', 12, 0, 0, NULL, NULL
