SELECT p.id AS forecast_id, target_date AS date, symbol AS ticker, y_pred AS pred_close,
    adj_close AS true_close, abs(y_pred - adj_close) AS abs_error, model_name AS model
FROM predictions_daily p
JOIN tickers USING (ticker_id)
JOIN ohlcv_daily bar ON bar.ticker_id = p.ticker_id AND bar.dt = p.target_date
WHERE adj_close IS NOT NULL
