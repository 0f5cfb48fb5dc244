SELECT id AS forecast_id, target_date AS date, symbol AS ticker, y_pred AS pred_close,
    model_name AS model
FROM predictions_daily JOIN tickers USING (ticker_id)
