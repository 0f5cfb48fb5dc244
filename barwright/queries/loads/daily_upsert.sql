WITH incoming AS ${daily_bars}
SELECT * FROM ${bars_after_merge}
