SELECT * FROM (
    SELECT id AS forecast_id,
        unnest([
            CASE WHEN target_date <= dt THEN 'target_not_later' END,
            CASE WHEN NOT EXISTS (
                SELECT * FROM ohlcv_daily bar WHERE bar.ticker_id = p.ticker_id AND bar.dt = p.dt
            ) THEN 'no_base_bar' END,
            CASE WHEN EXISTS (
                SELECT * FROM ohlcv_daily bar
                WHERE bar.ticker_id = p.ticker_id AND bar.dt > p.dt AND bar.dt < p.target_date
            ) THEN 'skips_bar' END,
            CASE WHEN make_timestamp(epoch_us(created_at))::DATE > target_date THEN 'made_late' END
        ]) AS fault,
        ticker_id, model_name
    FROM predictions_daily p
)
WHERE fault IS NOT NULL
