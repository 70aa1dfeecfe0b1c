SELECT country, product_no, master_hts, export_id, exported_at,
    min(exported_at) OVER (PARTITION BY country, product_no) AS first_seen_at
FROM classified_products
QUALIFY recency = 1
