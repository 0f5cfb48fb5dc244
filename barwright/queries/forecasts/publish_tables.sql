-- The store after both merges takes the place of the given tables.
WITH merged_bars AS ${bars_upsert}, merged_forecasts AS ${predictions_store}
SELECT * FROM (
    WITH ohlcv_daily AS (FROM merged_bars),
    predictions_daily AS (SELECT row_number() OVER () AS id, * FROM merged_forecasts),
    published (table_name, symbol, day, amount) AS (
        SELECT 'stock_price', ticker, date::DATE, close FROM ${stock_price_view}
        UNION ALL SELECT 'stock_pred', ticker, date, pred_close FROM ${stock_pred_view}
        UNION ALL SELECT 'stock_pred_eval', ticker, date, abs_error FROM ${prediction_eval}
        UNION ALL SELECT 'dashboard_snapshot', symbol, last_dt, y_pred FROM ${dashboard_snapshot}
    )
    SELECT table_name, symbol, count(*) AS n_rows, max(day) AS last_date,
        coalesce(sum(abs(amount)) FILTER (isfinite(amount)), 0) AS total
    FROM published
    GROUP BY table_name, symbol
)
