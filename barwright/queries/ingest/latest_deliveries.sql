-- The provider's last usable word on each bar.
SELECT * FROM ${usable_deliveries}
QUALIFY seq = max(seq) OVER (PARTITION BY symbol, dt)
