SELECT * EXCLUDE (source, fetched_at) FROM ${classified_deliveries}
