WITH d AS (SELECT DISTINCT country, invoice_no, product_no FROM typed_declarations),
    g AS (SELECT DISTINCT country, invoice_no, product_no FROM clean_invoices)
SELECT country, invoice_no, a.product_no AS declared_product, b.product_no AS invoiced_product,
    levenshtein(upper(a.product_no), upper(b.product_no))::INT AS distance
FROM (SELECT * FROM d EXCEPT SELECT * FROM g) a
JOIN (SELECT * FROM g EXCEPT SELECT * FROM d) b USING (country, invoice_no)
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY country, invoice_no, a.product_no ORDER BY distance, b.product_no) = 1
