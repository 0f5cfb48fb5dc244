-- The deliveries of listed symbols, under the source label that the batch loads give them.
SELECT *, 'yfinance' AS source
FROM ${normalize_bars}
WHERE symbol IN (SELECT symbol FROM ${clean_symbols})
