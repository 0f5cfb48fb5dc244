WITH compared AS (
    SELECT symbol, dt, seq, ticker_id, stored.id,
        concat_ws(',',
            if(sent.open IS DISTINCT FROM stored.open, 'open', NULL),
            if(sent.high IS DISTINCT FROM stored.high, 'high', NULL),
            if(sent.low IS DISTINCT FROM stored.low, 'low', NULL),
            if(sent.close IS DISTINCT FROM stored.close, 'close', NULL),
            if(sent.adj_close IS DISTINCT FROM stored.adj_close, 'adj_close', NULL),
            if(sent.volume IS DISTINCT FROM stored.volume, 'volume', NULL)
        ) AS unequal
    FROM ${latest_deliveries} sent
    LEFT JOIN tickers USING (symbol)
    LEFT JOIN ohlcv_daily stored USING (ticker_id, dt)
)
SELECT symbol, dt, seq,
    CASE
        WHEN ticker_id IS NULL THEN 'unknown_symbol'
        WHEN id IS NULL THEN 'not_stored'
        ELSE 'differs'
    END AS status,
    if(id IS NULL, '', unequal) AS differing
FROM compared
WHERE unequal <> ''
