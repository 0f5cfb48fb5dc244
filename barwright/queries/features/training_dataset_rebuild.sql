WITH first_run AS (
    SELECT *, TIMESTAMPTZ '2025-09-06 00:00:00+00' AS created_at FROM ${training_dataset_build}
),
second_run AS ${corrected_training_rows}
SELECT * FROM first_run ANTI JOIN second_run USING (ticker_id, asof_date)
UNION ALL
SELECT second_run.*, coalesce(created_at, TIMESTAMPTZ '2025-10-01 00:00:00+00')
FROM second_run LEFT JOIN first_run USING (ticker_id, asof_date)
