WITH offered AS (
    SELECT symbol, count(*) AS n, bool_or(status = 'failed') AS failed
    FROM ${normalize_bars}
    WHERE dt BETWEEN DATE '2022-09-07' AND DATE '2025-09-06'
    GROUP BY symbol
),
report AS (
    SELECT symbol, ticker_id IS NULL AS is_new,
        CASE
            WHEN has_bars THEN 'skipped'
            WHEN failed THEN 'failed'
            WHEN n IS NULL THEN 'empty'
            ELSE 'loaded'
        END AS status,
        if(status = 'loaded', n, 0) AS rows_attempted
    FROM ${clean_symbols}
    LEFT JOIN ${ticker_coverage} USING (symbol)
    LEFT JOIN offered USING (symbol)
)
SELECT *, (sum(rows_attempted) OVER ())::BIGINT AS total_attempted FROM report
