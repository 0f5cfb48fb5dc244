SELECT DISTINCT ON (ticker_id) ticker_id, model_name, rmse, n_scored,
    count(*) OVER rivals AS n_models
FROM ${model_rmse}
WINDOW rivals AS (PARTITION BY ticker_id)
QUALIFY rmse <= (1 + 1e-9) * min(rmse) OVER rivals
ORDER BY ticker_id, model_name
