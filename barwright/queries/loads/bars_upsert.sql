WITH incoming AS ${accepted_corrections}
SELECT * EXCLUDE (id), id AS kept_id FROM ohlcv_daily ANTI JOIN incoming USING (ticker_id, dt)
UNION ALL
SELECT incoming.*, id FROM incoming LEFT JOIN ohlcv_daily USING (ticker_id, dt)
