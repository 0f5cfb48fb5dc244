WITH incoming AS (
    SELECT * FROM ${listed_deliveries}
    WHERE dt BETWEEN DATE '2025-07-31' AND DATE '2025-09-30'
    QUALIFY bool_and(status = 'ok') OVER (PARTITION BY symbol, dt)
        AND seq = max(seq) OVER (PARTITION BY symbol, dt)
)
SELECT * EXCLUDE (kept_id) FROM ${bars_after_merge}
