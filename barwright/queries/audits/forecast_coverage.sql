WITH spans AS (
    SELECT model_name, min(target_date) AS first_day, max(target_date) AS last_day
    FROM predictions_daily
    WHERE model_name IS NOT NULL
    GROUP BY model_name
)
SELECT spans.model_name, bar.dt, count(DISTINCT bar.ticker_id) AS n_bars,
    count(DISTINCT p.ticker_id) AS n_covered, n_covered / n_bars AS coverage
FROM spans
JOIN ohlcv_daily bar ON bar.dt BETWEEN first_day AND last_day
LEFT JOIN predictions_daily p
    ON p.model_name = spans.model_name AND p.ticker_id = bar.ticker_id AND p.target_date = bar.dt
GROUP BY spans.model_name, bar.dt
