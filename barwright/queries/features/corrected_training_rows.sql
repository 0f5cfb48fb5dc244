-- The training rows of the bars after the staged corrections.
WITH histories AS (SELECT ticker_id AS series, * FROM ${bars_upsert})
SELECT series AS ticker_id, * EXCLUDE (series) FROM ${labelled_histories}
