SELECT model_name, date_trunc('month', target_date)::DATE AS month_start, count(*) AS n_scored,
    sqrt(avg(miss * miss)) AS rmse,
    sqrt(avg(pow(base.adj_close - true_close, 2))) AS naive_rmse,
    count(*) FILTER (sign(y_pred - base.adj_close) = sign(true_close - base.adj_close)) / count(*)
        AS hit_rate
FROM ${scored_forecasts} JOIN ohlcv_daily base USING (ticker_id, dt)
WHERE isfinite(base.adj_close)
GROUP BY model_name, month_start
