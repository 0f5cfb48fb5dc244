SELECT symbol, count(*) AS n_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM provider_bars
GROUP BY symbol
QUALIFY n_rows * 100 >= total_rows
