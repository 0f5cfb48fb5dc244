WITH compared AS (
    SELECT ticker_id, dt, row_number() OVER (PARTITION BY ticker_id ORDER BY dt) AS place,
        was.id IS NULL
            OR now.adj_close IS DISTINCT FROM was.adj_close
            OR now.volume IS DISTINCT FROM was.volume AS changed
    FROM ${bars_upsert} now
    LEFT JOIN ohlcv_daily was USING (ticker_id, dt)
),
touched AS (
    SELECT bar.ticker_id, bar.dt AS asof_date
    FROM compared bar
    JOIN compared cause ON cause.ticker_id = bar.ticker_id AND cause.changed
        AND bar.place BETWEEN cause.place - 1 AND cause.place + 19
)
SELECT * FROM ${corrected_training_rows} SEMI JOIN touched USING (ticker_id, asof_date)
