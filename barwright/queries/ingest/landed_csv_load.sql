SELECT seq, p.symbol, d.dt, p.open, p.high, p.low, p.close, p.adj_close, p.volume
FROM provider_bars p
JOIN ${classified_deliveries} d USING (seq)
WHERE p.error_text IS NULL
    AND p.symbol IN (SELECT symbol FROM ${clean_symbols})
    AND d.dt >= DATE '2022-09-07' AND d.dt < DATE '2025-09-07'
