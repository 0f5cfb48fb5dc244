WITH incoming AS (
    SELECT * FROM ${listed_deliveries}
    WHERE dt BETWEEN DATE '2022-09-07' AND DATE '2025-09-06'
        AND symbol NOT IN (SELECT symbol FROM tickers SEMI JOIN ohlcv_daily USING (ticker_id))
    QUALIFY bool_and(status = 'ok') OVER (PARTITION BY symbol)
        AND seq = min(seq) OVER (PARTITION BY symbol, dt)
)
SELECT * EXCLUDE (kept_id) FROM ${bars_after_merge}
