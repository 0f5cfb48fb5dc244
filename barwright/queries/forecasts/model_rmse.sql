SELECT ticker_id, model_name, count(*) AS n_scored, sqrt(avg(miss * miss)) AS rmse,
    avg(abs(miss)) AS mae
FROM ${scored_forecasts}
GROUP BY ticker_id, model_name
