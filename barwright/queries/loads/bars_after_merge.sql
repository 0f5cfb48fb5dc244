-- The stored bars by symbol, after upserting the enclosing statement's `incoming` bars.
WITH stored AS (SELECT * FROM ohlcv_daily JOIN tickers USING (ticker_id))
SELECT symbol, dt, open, high, low, close, adj_close, volume, source, id AS kept_id
FROM stored ANTI JOIN incoming USING (symbol, dt)
UNION ALL
SELECT symbol, dt, i.open, i.high, i.low, i.close, i.adj_close, i.volume, i.source, stored.id
FROM incoming i LEFT JOIN stored USING (symbol, dt)
