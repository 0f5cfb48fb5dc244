WITH outcomes AS (
    SELECT p.run_id, count(*) AS n_forecasts, count(miss) AS n_scored,
        sqrt(avg(miss * miss)) AS rmse
    FROM predictions_daily p LEFT JOIN ${scored_forecasts} USING (id)
    WHERE p.run_id IS NOT NULL
    GROUP BY p.run_id
)
SELECT run_id, model_runs.run_id IS NOT NULL AS tracked, model_name, status,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s,
    coalesce(n_forecasts, 0) AS n_forecasts, coalesce(n_scored, 0) AS n_scored, rmse
FROM model_runs FULL JOIN outcomes USING (run_id)
