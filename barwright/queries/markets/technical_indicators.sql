WITH RECURSIVE priced AS MATERIALIZED (
    SELECT ticker_id, dt, adj_close AS price, row_number() OVER bars AS place,
        adj_close - lag(adj_close) OVER bars AS move
    FROM ohlcv_daily
    WHERE isfinite(adj_close) AND adj_close > 0
    WINDOW bars AS (PARTITION BY ticker_id ORDER BY dt)
),
smoothed (ticker_id, dt, place, fast, slow, signal, gain, loss) AS (
    SELECT ticker_id, dt, place, price, price, 0::DOUBLE, NULL::DOUBLE, NULL::DOUBLE
    FROM priced
    WHERE place = 1
    UNION ALL
    SELECT bar.ticker_id, bar.dt, bar.place,
        fast + (price - fast) * 2 / 13 AS next_fast,
        slow + (price - slow) * 2 / 27 AS next_slow,
        0.2 * (next_fast - next_slow) + 0.8 * signal,
        coalesce((greatest(move, 0) + 13 * gain) / 14, greatest(move, 0)),
        coalesce((greatest(-move, 0) + 13 * loss) / 14, greatest(-move, 0))
    FROM smoothed
    JOIN priced bar ON bar.ticker_id = smoothed.ticker_id AND bar.place = smoothed.place + 1
)
SELECT ticker_id, dt, fast AS ema_12, slow AS ema_26, fast - slow AS macd, signal AS macd_signal,
    100 * gain / nullif(gain + loss, 0) AS rsi_14
FROM smoothed
