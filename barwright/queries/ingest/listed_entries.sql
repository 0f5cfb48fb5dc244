-- The entries of the symbol list that aren't blank, stripped of Unicode white space.
SELECT * FROM (
    SELECT * REPLACE (
        regexp_replace(symbol, '^[\t-\r\x1C-\x1F\x85\pZ]+|[\t-\r\x1C-\x1F\x85\pZ]+$', '', 'g')
            AS symbol
    )
    FROM symbol_universe
)
WHERE symbol <> ''
