-- SQLite has no NaN and stores null instead, which the export reports.
SELECT * REPLACE (
    nullif(open, 'NaN') AS open,
    nullif(high, 'NaN') AS high,
    nullif(low, 'NaN') AS low,
    nullif(close, 'NaN') AS close,
    nullif(adj_close, 'NaN') AS adj_close
), list_contains([open, high, low, close, adj_close], 'NaN'::DOUBLE) AS is_altered
FROM ${accepted_corrections}
