WITH flagged AS (
    SELECT *, (open, high, low, close, adj_close, volume) AS measures,
        measures IS DISTINCT FROM lag(measures) OVER (PARTITION BY symbol, dt ORDER BY seq) AS opens
    FROM ${usable_deliveries}
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol, dt ORDER BY seq) AS version_no
    FROM flagged
)
SELECT symbol, dt, version_no, min(seq) AS from_seq,
    lead(min(seq)) OVER (PARTITION BY symbol, dt ORDER BY version_no) AS to_seq,
    count(*) AS n_deliveries, open, high, low, close, adj_close, volume
FROM numbered
GROUP BY symbol, dt, version_no, open, high, low, close, adj_close, volume
