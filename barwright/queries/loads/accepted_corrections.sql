-- The last valid staged row of each bar.
SELECT * EXCLUDE (seq)
FROM staged_bars
WHERE dt IS NOT NULL AND ticker_id IN (SELECT ticker_id FROM tickers)
QUALIFY row_number() OVER (PARTITION BY ticker_id, dt ORDER BY seq DESC) = 1
