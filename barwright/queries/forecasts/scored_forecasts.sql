-- The forecasts that can be judged, with the price that came true and their error.
SELECT p.*, adj_close AS true_close, y_pred - adj_close AS miss
FROM predictions_daily p
JOIN ohlcv_daily bar ON bar.ticker_id = p.ticker_id AND bar.dt = p.target_date
WHERE model_name IS NOT NULL AND isfinite(y_pred) AND isfinite(adj_close)
