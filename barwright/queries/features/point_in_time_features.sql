WITH snapshots AS (
    SELECT unnest(['2025-07-01', '2025-08-01', '2025-09-01', '2025-10-01'])::DATE AS known_on
),
histories AS (
    SELECT {'known_on': known_on, 'symbol': symbol} AS series, dt, adj_close, volume
    FROM ${usable_deliveries} JOIN snapshots ON epoch_us(fetched_at) < epoch_us(known_on)
    QUALIFY seq = max(seq) OVER (PARTITION BY known_on, symbol, dt)
)
SELECT series.known_on, series.symbol, dt, count(*) OVER (PARTITION BY series) AS n_bars,
    * EXCLUDE (series, dt)
FROM ${history_features}
QUALIFY dt = max(dt) OVER (PARTITION BY series)
