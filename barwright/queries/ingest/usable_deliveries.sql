SELECT * EXCLUDE (status) FROM ${classified_deliveries} WHERE status = 'ok'
