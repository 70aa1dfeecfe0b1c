SELECT *, CASE
    WHEN invoice_no IS NULL OR product_no IS NULL THEN 'null_key'
    WHEN count(DISTINCT side) OVER (PARTITION BY country, invoice_no) = 1 THEN 'no_invoice'
    WHEN count(DISTINCT side) OVER (PARTITION BY country, invoice_no, product_no) = 1 THEN 'no_product'
END AS reason
FROM period_lines
QUALIFY reason IS NOT NULL
