WITH last_prices AS (
    SELECT DISTINCT ON (ticker_id) ticker_id, dt AS last_dt, adj_close AS last_price
    FROM ohlcv_daily
    WHERE isfinite(adj_close) AND adj_close > 0
    ORDER BY ticker_id, dt DESC
),
served AS (
    SELECT DISTINCT ON (ticker_id) ticker_id, model_name AS best_model, rmse, target_date, y_pred
    FROM ${select_best_model} JOIN predictions_daily USING (ticker_id, model_name)
    ORDER BY ticker_id, target_date DESC, id DESC
)
SELECT ticker_id, symbol, name, last_dt, last_price, best_model, rmse, target_date, y_pred
FROM tickers LEFT JOIN last_prices USING (ticker_id) LEFT JOIN served USING (ticker_id)
