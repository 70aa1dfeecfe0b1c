-- The lines that staging keeps, once each, before their origins are mapped.
SELECT * REPLACE (coalesce(product_no, 'Blank') AS product_no, nullif(hts, '') AS hts),
    date_trunc('month', entry_date) = date_trunc('month', max(entry_date) OVER ()) AS in_period
FROM typed_declarations
WHERE entry_date IS NOT NULL
