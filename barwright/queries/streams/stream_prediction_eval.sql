SELECT target_date AS date, tickers.symbol AS ticker, y_pred AS pred_close, adj_close AS true_close,
    abs(y_pred - adj_close) AS abs_error, model_name AS model
FROM ${accepted_forecasts}
JOIN tickers USING (ticker_id)
JOIN ${latest_deliveries} bar ON bar.symbol = tickers.symbol AND bar.dt = target_date
