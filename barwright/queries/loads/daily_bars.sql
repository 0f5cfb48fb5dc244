-- What the daily run of 2025-09-06 merges.
SELECT * FROM ${listed_deliveries}
WHERE dt = DATE '2025-09-05'
QUALIFY bool_and(status = 'ok') OVER (PARTITION BY symbol)
    AND seq = max(seq) OVER (PARTITION BY symbol)
