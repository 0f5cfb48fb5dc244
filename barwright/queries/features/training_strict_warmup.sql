SELECT * FROM ${training_dataset_build}
SEMI JOIN (
    SELECT ticker_id, dt AS asof_date
    FROM ohlcv_daily
    QUALIFY 21 = count(*) FILTER (isfinite(adj_close) AND adj_close > 0)
        OVER (PARTITION BY ticker_id ORDER BY dt ROWS BETWEEN 19 PRECEDING AND 1 FOLLOWING)
) USING (ticker_id, asof_date)
