-- One row per download, date entry and measure. Its day or value is null where it can't be read.
WITH measures (measure, heading) AS (
    VALUES ('open', 'Open'), ('high', 'High'), ('low', 'Low'), ('close', 'Close'),
        ('adj_close', 'Adj Close'), ('volume', 'Volume')
),
frames AS (SELECT DISTINCT ON (seq) * FROM provider_frames),
entries AS (
    SELECT seq, symbol, unnest(bar_dates) AS entry, generate_subscripts(bar_dates, 1) AS row_no
    FROM frames
),
chosen AS (
    SELECT seq, measure, one.cells AS cells
    FROM (SELECT seq, unnest(series) AS one, generate_subscripts(series, 1) AS place FROM frames)
    JOIN measures ON one.header[1] IN (measure, heading)
    QUALIFY place = min(place) OVER (PARTITION BY seq, measure)
),
cells AS (
    SELECT seq, measure, unnest(cells) AS cell, generate_subscripts(cells, 1) AS row_no FROM chosen
),
numbers AS (
    SELECT seq, symbol, row_no, entry, measure,
        CASE
            WHEN cell IS NULL OR cell IN ('', 'NaN') THEN 0
            WHEN regexp_full_match(cell, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(cell AS DOUBLE)
        END AS number
    FROM (SELECT * FROM entries, measures)
    LEFT JOIN cells USING (seq, measure, row_no)
)
SELECT seq, symbol, row_no::INT AS row_no, measure,
    CASE WHEN regexp_matches(entry, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND entry >= '0001'
        THEN try_cast(left(entry, 10) AS DATE) END AS dt,
    CASE WHEN isfinite(number)
        AND (measure <> 'volume' OR (number >= -pow(2, 63) AND number < pow(2, 63)))
        THEN number END AS value
FROM numbers
