-- How many lines each side has of every whole key, on all dates and in all countries.
SELECT country, invoice_no, product_no, count(*) FILTER (declared) AS declared_lines,
    count(*) FILTER (NOT declared) AS invoiced_lines
FROM (
    SELECT country, invoice_no, coalesce(product_no, 'Blank') AS product_no, true AS declared
    FROM typed_declarations
    UNION ALL
    SELECT country, invoice_no, product_no, false FROM clean_invoices
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
