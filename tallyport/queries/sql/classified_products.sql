-- The classification rows that have a code, numbered from each product's latest.
SELECT *, row_number() OVER (
    PARTITION BY country, product_no ORDER BY exported_at DESC, export_id DESC, row_no DESC
) AS recency
FROM read_classification
WHERE master_hts IS NOT NULL
