WITH backfilled AS (
    SELECT * FROM ${listed_deliveries}
    WHERE dt BETWEEN DATE '2022-09-05' AND DATE '2025-09-04'
    QUALIFY bool_and(status = 'ok') OVER (PARTITION BY symbol)
        AND seq = min(seq) OVER (PARTITION BY symbol, dt)
),
histories AS (
    SELECT symbol AS series, * FROM (SELECT * FROM backfilled UNION ALL SELECT * FROM ${daily_bars})
)
SELECT series AS symbol, * EXCLUDE (series) FROM ${labelled_histories}
