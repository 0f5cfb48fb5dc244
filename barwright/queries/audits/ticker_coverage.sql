SELECT ticker_id, symbol, count(dt) > 0 AS has_bars, count(dt) AS n_bars,
    min(dt) AS first_dt, max(dt) AS last_dt,
    ((SELECT max(dt) FROM ohlcv_daily) - max(dt))::INT AS days_behind
FROM tickers LEFT JOIN ohlcv_daily USING (ticker_id)
GROUP BY ticker_id, symbol
