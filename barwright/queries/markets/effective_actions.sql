-- The last notice for each ticker and ex-date.
SELECT ticker_id, ex_date, dividends, stock_splits
FROM corporate_actions JOIN tickers USING (symbol)
WHERE ex_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker_id, ex_date ORDER BY seq DESC) = 1
