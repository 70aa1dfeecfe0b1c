SELECT country, hts_gts, hts_cusres, compare_hts AS verdict, count(*) AS line_count,
    count(DISTINCT product_number_cusres) AS product_count,
    count(*) FILTER (master_hts = hts_gts) AS master_backs_invoice,
    count(*) FILTER (master_hts = hts_cusres) AS master_backs_declared
FROM reconcile_all
WHERE compare_hts IN ('Different', 'SYSTEM')
GROUP BY ALL
