SELECT row_id, country, product_no, entry_date, hts,
    arg_min(c.master_hts, recency) FILTER (c.exported_at::DATE <= entry_date) AS master_hts,
    max(c.exported_at) FILTER (c.exported_at::DATE <= entry_date) AS exported_at,
    arg_min(c.master_hts, recency) AS current_hts
FROM dated_declarations
JOIN audited_countries USING (country)
LEFT JOIN classified_products c USING (country, product_no)
GROUP BY ALL
