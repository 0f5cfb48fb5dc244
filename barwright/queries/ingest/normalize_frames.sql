SELECT seq, row_no, symbol, dt,
    max(value) FILTER (measure = 'open') AS open,
    max(value) FILTER (measure = 'high') AS high,
    max(value) FILTER (measure = 'low') AS low,
    max(value) FILTER (measure = 'close') AS close,
    max(value) FILTER (measure = 'adj_close') AS adj_close,
    trunc(max(value) FILTER (measure = 'volume'))::BIGINT AS volume
FROM ${frame_cells}
WHERE seq IN (SELECT seq FROM ${fetch_isolate_errors} WHERE status = 'ok')
GROUP BY seq, row_no, symbol, dt
