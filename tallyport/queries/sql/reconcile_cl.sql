SELECT * FROM reconcile_all WHERE country = 'CL'
