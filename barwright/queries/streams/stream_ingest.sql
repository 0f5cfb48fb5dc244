WITH incoming AS ${latest_deliveries}
SELECT * FROM ${bars_after_merge}
