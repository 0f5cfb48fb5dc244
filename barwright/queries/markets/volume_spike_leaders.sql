SELECT dt,
    (row_number() OVER (PARTITION BY dt ORDER BY round(vol_z20, 6) DESC, ticker_id))::INT AS place,
    ticker_id, volume, vol_z20
FROM ${features_daily} JOIN ohlcv_daily USING (ticker_id, dt)
WHERE round(vol_z20, 6) > 0
QUALIFY place <= 10
