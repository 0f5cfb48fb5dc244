SELECT ticker_id, symbol, first_dt AS first_stored, n_bars AS n_stored,
    min(dt) AS first_missed, count(DISTINCT dt) AS n_missed
FROM ${ticker_coverage} JOIN ${usable_deliveries} USING (symbol)
WHERE dt BETWEEN DATE '2022-09-07' AND DATE '2025-09-06' AND dt < first_dt
GROUP BY ALL
