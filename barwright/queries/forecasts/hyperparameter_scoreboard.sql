WITH settings AS (
    SELECT DISTINCT run_id, entry.param, entry.setting
    FROM (SELECT run_id, unnest(params) AS entry FROM model_runs)
    WHERE entry.param IS NOT NULL AND entry.setting IS NOT NULL
)
SELECT model_name, param, setting, count(DISTINCT run_id) AS n_runs, count(*) AS n_scored,
    sqrt(avg(miss * miss)) AS rmse
FROM ${scored_forecasts} JOIN settings USING (run_id)
GROUP BY model_name, param, setting
