SELECT dt::TIMESTAMP AS date, open, high, low, close, volume,
    coalesce(dividends, 0) AS dividends, coalesce(stock_splits, 0) AS stock_splits, symbol AS ticker
FROM ohlcv_daily bar
JOIN tickers USING (ticker_id)
LEFT JOIN ${effective_actions} action ON action.ticker_id = bar.ticker_id AND ex_date = dt
