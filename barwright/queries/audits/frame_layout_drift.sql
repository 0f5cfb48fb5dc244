WITH headings AS (
    SELECT seq, symbol, fetched_at, unnest(series) AS one, generate_subscripts(series, 1) AS place
    FROM (SELECT DISTINCT ON (seq) * FROM provider_frames)
),
layouts AS (
    SELECT seq, symbol, fetched_at,
        string_agg(coalesce(one.header[1], ''), '|' ORDER BY place) AS layout,
        max(coalesce(len(one.header), 0))::INT AS n_levels
    FROM headings
    GROUP BY seq, symbol, fetched_at
)
SELECT layout, n_levels, count(*) AS n_frames, count(DISTINCT symbol) AS n_symbols,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM layouts
GROUP BY layout, n_levels
