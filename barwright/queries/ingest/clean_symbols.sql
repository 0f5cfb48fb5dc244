SELECT symbol, min(list_pos) AS list_pos, count(*) AS n_entries
FROM ${listed_entries}
GROUP BY symbol
