SELECT t.ticker_id, asof_date, following.dt AS label_date,
    CASE
        WHEN asof_date >= DATE '2025-06-01' THEN 'test'
        WHEN following.dt < DATE '2025-06-01' THEN 'train'
        ELSE 'purged'
    END AS split
FROM ${training_dataset_build} t
ASOF JOIN ohlcv_daily following ON following.ticker_id = t.ticker_id AND following.dt > t.asof_date
WHERE isfinite(
    list_sum([lag_close_1, ma_5, ma_20, ma_gap, std_20, lag_vol_1, vol_z20, y_price_next])
)
