SELECT ticker_id, date_trunc('month', dt)::DATE AS month_start, count(*) AS n_bars,
    first(open ORDER BY dt) FILTER (isfinite(open) AND open > 0) AS open,
    max(high) FILTER (isfinite(high) AND high > 0) AS high,
    min(low) FILTER (isfinite(low) AND low > 0) AS low,
    last(close ORDER BY dt) FILTER (isfinite(close) AND close > 0) AS close,
    last(adj_close ORDER BY dt) FILTER (isfinite(adj_close) AND adj_close > 0) AS adj_close,
    try_cast(sum(volume) AS BIGINT) AS volume
FROM ohlcv_daily
GROUP BY ticker_id, month_start
