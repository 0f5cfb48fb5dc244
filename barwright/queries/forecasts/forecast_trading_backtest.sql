WITH usable AS (
    SELECT model_name, target_date, true_close / base.adj_close - 1 AS gain,
        y_pred > base.adj_close AS bought
    FROM ${scored_forecasts} p JOIN ohlcv_daily base USING (ticker_id, dt)
    WHERE true_close > 0 AND base.adj_close > 0 AND isfinite(base.adj_close)
        AND p.id NOT IN (SELECT forecast_id FROM ${forecast_timing_audit})
),
days AS (
    SELECT model_name, target_date, count(*) AS n_usable, count(*) FILTER (bought) AS n_bought,
        coalesce(avg(gain) FILTER (bought), 0) AS day_return,
        product(1 + day_return) OVER so_far AS equity,
        product(1 + avg(gain)) OVER so_far AS hold_all_equity
    FROM usable
    GROUP BY model_name, target_date
    WINDOW so_far AS (PARTITION BY model_name ORDER BY target_date)
)
SELECT *,
    1 - equity / greatest(1, max(equity) OVER (PARTITION BY model_name ORDER BY target_date))
        AS drawdown
FROM days
