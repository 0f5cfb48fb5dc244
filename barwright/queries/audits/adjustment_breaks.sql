SELECT ticker_id, dt, lag(dt) OVER priced AS previous_dt,
    (adj_close / lag(adj_close) OVER priced) / (restated_close / lag(restated_close) OVER priced)
        AS distortion
FROM ohlcv_daily JOIN ${adjusted_close_restate} USING (ticker_id, dt)
WHERE isfinite(adj_close) AND adj_close > 0 AND isfinite(restated_close) AND restated_close > 0
WINDOW priced AS (PARTITION BY ticker_id ORDER BY dt)
QUALIFY abs(distortion - 1) > 0.005
