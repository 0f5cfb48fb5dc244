WITH scored AS ${scored_forecasts},
candidates AS (
    SELECT today.id, ticker_id, today.target_date, model_name, today.y_pred, today.miss,
        sqrt(avg(earlier.miss * earlier.miss)) AS past_rmse
    FROM scored today JOIN scored earlier USING (ticker_id, model_name)
    WHERE earlier.target_date < today.target_date
    GROUP BY ALL
)
SELECT DISTINCT ON (ticker_id, target_date)
    ticker_id, target_date, model_name, past_rmse, y_pred, abs(miss) AS abs_error
FROM candidates
QUALIFY past_rmse <= (1 + 1e-9) * min(past_rmse) OVER (PARTITION BY ticker_id, target_date)
ORDER BY ticker_id, target_date, model_name, id DESC
