WITH delivered AS (
    SELECT *, (open, high, low, close, adj_close, volume) AS measures FROM ${usable_deliveries}
),
repeated AS (
    SELECT symbol, dt, count(*) AS n_deliveries, min(seq) AS first_seq, max(seq) AS last_seq
    FROM delivered
    GROUP BY symbol, dt
    HAVING count(*) > 1
)
SELECT repeated.*, oldest.adj_close AS first_adj_close, newest.adj_close AS last_adj_close,
    oldest.measures <> newest.measures AS corrected
FROM repeated
JOIN delivered oldest ON oldest.seq = first_seq
JOIN delivered newest ON newest.seq = last_seq
