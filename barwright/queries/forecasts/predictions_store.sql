WITH incoming AS ${accepted_forecasts}
SELECT ticker_id, target_date, model_name, dt, y_pred, run_id, created_at, id AS kept_id
FROM predictions_daily ANTI JOIN incoming USING (ticker_id, target_date, model_name)
UNION ALL
SELECT ticker_id, target_date, model_name, incoming.dt, incoming.y_pred, incoming.run_id,
    if(id IS NULL, TIMESTAMPTZ '2025-10-15 00:00:00+00', created_at), id
FROM incoming LEFT JOIN predictions_daily USING (ticker_id, target_date, model_name)
