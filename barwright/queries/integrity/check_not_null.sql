WITH filled (table_name, n_rows, column_name, n_filled) AS (
    SELECT 'tickers', count(*), unnest(['ticker_id', 'symbol']),
        unnest([count(ticker_id), count(symbol)])
    FROM tickers
    UNION ALL
    SELECT 'ohlcv_daily', count(*), unnest(['id', 'ticker_id', 'dt']),
        unnest([count(id), count(ticker_id), count(dt)])
    FROM ohlcv_daily
    UNION ALL
    SELECT 'staged_bars', count(*), unnest(['ticker_id', 'dt']),
        unnest([count(ticker_id), count(dt)])
    FROM staged_bars
    UNION ALL
    SELECT 'predictions_daily', count(*),
        unnest(['id', 'ticker_id', 'dt', 'target_date', 'y_pred']),
        unnest([count(id), count(ticker_id), count(dt), count(target_date), count(y_pred)])
    FROM predictions_daily
    UNION ALL
    SELECT 'staged_forecasts', count(*), unnest(['ticker_id', 'dt', 'target_date', 'y_pred']),
        unnest([count(ticker_id), count(dt), count(target_date), count(y_pred)])
    FROM staged_forecasts
)
SELECT table_name, column_name, n_rows, n_rows - n_filled AS n_null, n_rows = n_filled AS passed
FROM filled
