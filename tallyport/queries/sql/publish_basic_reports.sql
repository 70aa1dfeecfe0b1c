SELECT coalesce(COLUMNS('.*')::VARCHAR, '-') AS "\0"
FROM (SELECT * EXCLUDE (invoice_row_id, declared_row_id) FROM reconcile_basic)
