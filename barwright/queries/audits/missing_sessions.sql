WITH days AS (
    SELECT ticker_id, exchange, first_dt + unnest(range(last_dt - first_dt + 1))::INT AS dt
    FROM ${ticker_coverage} JOIN tickers USING (ticker_id)
),
sessions AS (
    SELECT ticker_id, dt, row_number() OVER (PARTITION BY ticker_id ORDER BY dt) AS session_no
    FROM days
    ANTI JOIN market_holidays shut ON shut.exchange = days.exchange AND shut.holiday = days.dt
    WHERE isodow(dt) <= 5
),
missing AS (
    SELECT *, session_no - row_number() OVER (PARTITION BY ticker_id ORDER BY dt) AS run
    FROM sessions ANTI JOIN ohlcv_daily USING (ticker_id, dt)
)
SELECT ticker_id, min(dt) AS gap_start, max(dt) AS gap_end, count(*) AS n_sessions
FROM missing
GROUP BY ticker_id, run
