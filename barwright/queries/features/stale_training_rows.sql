WITH corrected AS ${bars_upsert},
stale AS (
    SELECT * FROM ${training_dataset_build}
    ANTI JOIN ${corrected_training_rows} USING (ticker_id, asof_date)
)
SELECT stale.ticker_id, asof_date, lag_close_1, y_price_next,
    concat_ws(',',
        if(earlier.adj_close IS NULL, 'previous', NULL),
        if(later.adj_close IS NULL, 'next', NULL)
    ) AS lost
FROM stale
ASOF JOIN corrected earlier ON earlier.ticker_id = stale.ticker_id AND earlier.dt < asof_date
ASOF JOIN corrected later ON later.ticker_id = stale.ticker_id AND later.dt > asof_date
