SELECT *, count(*) AS line_count
FROM (
    SELECT 'origin' AS lookup, NULL AS country, origin AS code
    FROM declarations ANTI JOIN (SELECT * FROM origin_map WHERE mapped_origin IS NOT NULL) USING (origin)
    UNION ALL
    SELECT 'tariff', country, code FROM invoice_tariff_codes WHERE NOT has_tariff
    UNION ALL
    SELECT 'classification', country, product_no
    FROM clean_invoices
    JOIN audited_countries USING (country)
    ANTI JOIN classified_products USING (country, product_no)
)
WHERE code IS NOT NULL
GROUP BY ALL
