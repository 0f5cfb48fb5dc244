-- The features of each bar in the enclosing statement's `histories`, one history per `series`.
-- Every bar is paired with those in its window, and deviations take a second pass over the pairs.
WITH placed AS (
    SELECT series, dt, adj_close AS price, volume::DOUBLE AS shares,
        row_number() OVER (PARTITION BY series ORDER BY dt) AS place
    FROM histories
),
pairs AS (
    SELECT series, place + age AS place, age, price, shares FROM placed, range(20) ages (age)
),
means AS (
    SELECT series, place,
        max(price) FILTER (age = 1) AS lag_close_1,
        max(shares) FILTER (age = 1) AS lag_vol_1,
        avg(price) FILTER (age < 5) AS ma_5,
        avg(price) AS ma_20,
        if(min(shares) = max(shares), min(shares), avg(shares)) AS mean_shares
    FROM pairs
    GROUP BY series, place
),
spreads AS (
    SELECT series, place,
        sqrt(sum(pow(price - ma_20, 2)) / nullif(count(price) - 1, 0)) AS std_20,
        sqrt(sum(pow(shares - mean_shares, 2)) / nullif(count(shares) - 1, 0)) AS std_shares
    FROM pairs JOIN means USING (series, place)
    GROUP BY series, place
)
SELECT series, dt, lag_close_1, ma_5, ma_20, ma_5 - ma_20 AS ma_gap, std_20, lag_vol_1,
    CASE WHEN std_shares > 0 THEN (shares - mean_shares) / std_shares END AS vol_z20
FROM placed JOIN means USING (series, place) JOIN spreads USING (series, place)
