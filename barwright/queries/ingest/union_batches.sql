SELECT feed, seq, row_no, symbol, ticker_id, dt, open, high, low, close, adj_close, volume, source
FROM (
    SELECT *, 'bars' AS feed, 1 AS row_no FROM ${usable_deliveries}
    UNION ALL BY NAME
    SELECT *, 'frames' AS feed, 'yfinance' AS source FROM ${normalize_frames}
)
LEFT JOIN tickers USING (symbol)
