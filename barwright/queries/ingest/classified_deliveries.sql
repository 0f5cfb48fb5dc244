-- Each distinct delivery with its day, its status, and typed measures where it is usable.
WITH dated AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_matches(bar_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND bar_date >= '0001'
            THEN try_cast(left(bar_date, 10) AS DATE) END AS dt
    FROM provider_bars
),
judged AS (
    SELECT *,
        CASE
            WHEN dt IS NULL THEN 'undated'
            WHEN error_text IS NOT NULL THEN 'failed'
            WHEN NOT isnan(volume) AND (volume < -pow(2, 63) OR volume >= pow(2, 63)) THEN 'failed'
            ELSE 'ok'
        END AS status
    FROM dated
)
SELECT seq, symbol, dt, status, source, fetched_at,
    CASE WHEN status = 'ok' THEN if(NOT isnan(open), open, 0) END AS open,
    CASE WHEN status = 'ok' THEN if(NOT isnan(high), high, 0) END AS high,
    CASE WHEN status = 'ok' THEN if(NOT isnan(low), low, 0) END AS low,
    CASE WHEN status = 'ok' THEN if(NOT isnan(close), close, 0) END AS close,
    CASE WHEN status = 'ok' THEN if(NOT isnan(adj_close), adj_close, 0) END AS adj_close,
    CASE WHEN status = 'ok' THEN trunc(if(NOT isnan(volume), volume, 0))::BIGINT END AS volume
FROM judged
