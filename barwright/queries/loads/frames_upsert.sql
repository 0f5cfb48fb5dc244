WITH incoming AS (
    SELECT *, 'yfinance' AS source
    FROM ${normalize_frames}
    WHERE symbol IN (SELECT symbol FROM ${clean_symbols})
    QUALIFY row_number() OVER (PARTITION BY symbol, dt ORDER BY seq DESC, row_no DESC) = 1
)
SELECT * EXCLUDE (kept_id) FROM ${bars_after_merge}
