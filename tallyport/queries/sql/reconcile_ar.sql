SELECT * EXCLUDE (ship_ref) FROM reconcile_all WHERE country = 'AR'
