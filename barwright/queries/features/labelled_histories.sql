-- The training rows of the enclosing statement's `histories`.
SELECT * RENAME (dt AS asof_date)
FROM ${history_features}
JOIN (
    SELECT series, lag(dt) OVER (PARTITION BY series ORDER BY dt) AS dt, adj_close AS y_price_next
    FROM histories
) USING (series, dt)
WHERE COLUMNS(['lag_close_1', 'ma_20', 'y_price_next']) IS NOT NULL
