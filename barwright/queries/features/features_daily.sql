WITH histories AS (SELECT ticker_id AS series, * FROM ohlcv_daily)
SELECT series AS ticker_id, * EXCLUDE (series) FROM ${history_features}
