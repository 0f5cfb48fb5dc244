WITH listed AS ${clean_symbols}
SELECT table_name, ticker_id, count(*) AS n_rows
FROM (
    SELECT 'tickers' AS table_name, ticker_id FROM tickers
    UNION ALL SELECT 'ohlcv_daily', ticker_id FROM ohlcv_daily
    UNION ALL SELECT 'predictions_daily', ticker_id FROM predictions_daily
    UNION ALL SELECT 'training_dataset', ticker_id FROM ${training_dataset_build}
)
WHERE ticker_id IN (SELECT ticker_id FROM tickers JOIN listed USING (symbol))
    OR NOT EXISTS (SELECT * FROM listed)
GROUP BY table_name, ticker_id
