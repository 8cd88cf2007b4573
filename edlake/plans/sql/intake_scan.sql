SELECT * EXCLUDE (received_at) FROM scan
