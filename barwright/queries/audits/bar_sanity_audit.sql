WITH measures AS (
    SELECT ticker_id, dt, source, true AS is_price,
        unnest([open, high, low, close, adj_close]) AS value
    FROM ohlcv_daily
    UNION ALL
    SELECT ticker_id, dt, source, false, volume FROM ohlcv_daily
),
comparable AS (
    SELECT * FROM ohlcv_daily
    WHERE isfinite(COLUMNS(['open', 'high', 'low', 'close'])) AND least(open, high, low, close) > 0
)
SELECT ticker_id, dt, 'null_measure' AS fault, source FROM measures WHERE value IS NULL
UNION SELECT ticker_id, dt, 'not_finite', source FROM measures WHERE NOT isfinite(value)
UNION SELECT ticker_id, dt, 'zero_price', source FROM measures WHERE is_price AND value = 0
UNION SELECT ticker_id, dt, 'negative', source FROM measures WHERE value < 0
UNION SELECT ticker_id, dt, if(high < low, 'high_below_low', 'outside_range'), source
FROM comparable
WHERE high < low OR greatest(open, close) > high OR least(open, close) < low
