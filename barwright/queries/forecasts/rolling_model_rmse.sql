SELECT id AS forecast_id, ticker_id, model_name, target_date,
    (count(*) OVER recent)::INT AS n_window, sqrt(avg(miss * miss) OVER recent) AS rmse_20
FROM ${scored_forecasts}
WINDOW recent AS (PARTITION BY ticker_id, model_name ORDER BY target_date, id ROWS 19 PRECEDING)
