WITH histories AS (SELECT symbol AS series, * FROM ${latest_deliveries})
SELECT series AS symbol, * EXCLUDE (series) FROM ${labelled_histories}
