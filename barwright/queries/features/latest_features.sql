WITH newest AS (
    SELECT * FROM ${features_daily} QUALIFY dt = max(dt) OVER (PARTITION BY ticker_id)
),
-- No closure can outlast three days for each listed holiday.
later_days AS (
    SELECT ticker_id, exchange,
        dt + unnest(range(1, 4 + 3 * (SELECT count(*) FROM market_holidays)))::INT AS holiday
    FROM newest LEFT JOIN tickers USING (ticker_id)
),
targets AS (
    SELECT ticker_id, min(holiday) AS target_date
    FROM later_days ANTI JOIN market_holidays USING (exchange, holiday)
    WHERE isodow(holiday) <= 5
    GROUP BY ticker_id
)
SELECT ticker_id, dt, target_date, newest.* EXCLUDE (ticker_id, dt)
FROM newest JOIN targets USING (ticker_id)
