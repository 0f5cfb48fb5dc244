-- The last valid staged forecast for each ticker, target date and model.
SELECT * FROM staged_forecasts
WHERE ticker_id IN (SELECT ticker_id FROM tickers) AND isfinite(y_pred)
    AND dt IS NOT NULL AND target_date IS NOT NULL AND model_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker_id, target_date, model_name ORDER BY seq DESC) = 1
