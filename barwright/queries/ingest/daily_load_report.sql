WITH offered AS (
    SELECT symbol, count(*) AS n, bool_or(status = 'failed') AS failed,
        array_to_string(list_sort(list(DISTINCT dt)), ', ') AS days
    FROM ${normalize_bars}
    WHERE dt BETWEEN DATE '2025-08-30' AND DATE '2025-09-05'
    GROUP BY symbol
),
report AS (
    SELECT symbol,
        CASE WHEN failed THEN 'failed' WHEN n IS NULL THEN 'empty' ELSE 'loaded' END AS status,
        if(status = 'loaded', n, 0) AS rows_attempted,
        if(status = 'loaded', days, '') AS dates
    FROM ${clean_symbols}
    LEFT JOIN offered USING (symbol)
)
SELECT *, (sum(rows_attempted) OVER ())::BIGINT AS total_attempted FROM report
