SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day,
    coalesce(source, 'unknown') AS source,
    count(*) AS n_rows,
    count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status = 'failed') AS n_failed,
    count(*) FILTER (status = 'undated') AS n_undated,
    count(*) FILTER (status = 'ok' AND adj_close = 0) AS n_zero_price,
    max(dt) FILTER (status = 'ok') AS newest_dt
FROM ${classified_deliveries}
GROUP BY 1, 2
