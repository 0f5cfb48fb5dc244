WITH factors AS (
    SELECT action.ticker_id, ex_date,
        if(dividends > 0 AND dividends < close, 1 - dividends / close, 1)
            / if(isfinite(stock_splits) AND stock_splits > 0, stock_splits, 1) AS own_factor
    FROM ${effective_actions} action
    ASOF LEFT JOIN (SELECT * FROM ohlcv_daily WHERE isfinite(close) AND close > 0) earlier
        ON earlier.ticker_id = action.ticker_id AND earlier.dt < action.ex_date
)
SELECT bar.ticker_id, dt, coalesce(product(own_factor), 1) AS factor,
    close * factor AS restated_close
FROM ohlcv_daily bar
LEFT JOIN factors ON factors.ticker_id = bar.ticker_id AND ex_date > dt
GROUP BY bar.ticker_id, dt, close
