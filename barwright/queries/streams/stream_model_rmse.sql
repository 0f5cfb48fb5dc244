SELECT model_name, date_trunc('week', target_date)::DATE AS week_start, count(*) AS n_scored,
    sqrt(avg(miss * miss)) AS rmse, max(abs(miss)) AS max_abs_error
FROM ${scored_forecasts}
GROUP BY model_name, week_start
