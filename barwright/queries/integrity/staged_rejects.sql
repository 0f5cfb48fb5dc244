SELECT * FROM (
    SELECT 'staged_bars' AS table_name, seq,
        CASE
            WHEN ticker_id IS NULL THEN 'null_ticker_id'
            WHEN dt IS NULL THEN 'null_dt'
            WHEN symbol IS NULL THEN 'unknown_ticker'
        END AS reason
    FROM staged_bars LEFT JOIN tickers USING (ticker_id)
    UNION
    SELECT 'staged_forecasts', seq,
        CASE
            WHEN ticker_id IS NULL THEN 'null_ticker_id'
            WHEN target_date IS NULL THEN 'null_target_date'
            WHEN model_name IS NULL THEN 'null_model_name'
            WHEN dt IS NULL THEN 'null_dt'
            WHEN y_pred IS NULL THEN 'null_y_pred'
            WHEN NOT isfinite(y_pred) THEN 'y_pred_not_finite'
            WHEN symbol IS NULL THEN 'unknown_ticker'
        END
    FROM staged_forecasts LEFT JOIN tickers USING (ticker_id)
)
WHERE reason IS NOT NULL
