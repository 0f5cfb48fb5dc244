SELECT * EXCLUDE (id), id AS kept_id FROM ohlcv_daily
UNION ALL
SELECT ticker_id, dt, open, high, low, close, adj_close, volume, 'yfinance', NULL
FROM ${usable_deliveries}
JOIN tickers USING (symbol)
ANTI JOIN ohlcv_daily USING (ticker_id, dt)
QUALIFY seq = min(seq) OVER (PARTITION BY ticker_id, dt)
