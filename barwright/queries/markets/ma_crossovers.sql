SELECT ticker_id, dt, if(ma_gap > 0, 'up', 'down') AS direction,
    lag(dt) OVER sided AS previous_dt, ma_5, ma_20
FROM ${features_daily}
WHERE isfinite(ma_gap) AND abs(ma_gap) > 1e-7
WINDOW sided AS (PARTITION BY ticker_id ORDER BY dt)
QUALIFY sign(ma_gap) <> lag(sign(ma_gap)) OVER sided
