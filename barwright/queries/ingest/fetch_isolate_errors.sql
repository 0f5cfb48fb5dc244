WITH flaws AS (
    SELECT seq, bool_or(dt IS NULL) AS bad_date, bool_or(value IS NULL) AS bad_number
    FROM ${frame_cells}
    GROUP BY seq
)
SELECT DISTINCT seq, symbol,
    CASE
        WHEN error_text IS NOT NULL THEN 'download_error'
        WHEN coalesce(len(bar_dates), 0) = 0 THEN 'empty'
        WHEN bad_date THEN 'bad_date'
        WHEN bad_number THEN 'bad_number'
        ELSE 'ok'
    END AS status,
    if(status = 'ok', len(bar_dates), 0) AS rows_attempted,
    error_text
FROM provider_frames
LEFT JOIN flaws USING (seq)
