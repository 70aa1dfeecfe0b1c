SELECT country, invoice_no, count(*) FILTER (declared) AS declared_lines,
    count(*) FILTER (NOT declared) AS invoiced_lines,
    coalesce(sum(line_amount) FILTER (declared), 0)::DECIMAL(26, 4) AS declared_amount,
    coalesce(sum(line_amount) FILTER (NOT declared), 0)::DECIMAL(26, 4) AS invoiced_amount,
    CASE
        WHEN invoiced_lines = 0 THEN 'not_invoiced'
        WHEN declared_lines = 0 THEN 'not_declared'
        WHEN abs(declared_amount - invoiced_amount) < 10 THEN 'balanced'
        ELSE 'different'
    END AS status
FROM (
    SELECT country, invoice_no, line_amount, true AS declared FROM typed_declarations
    UNION ALL
    SELECT country, invoice_no, line_amount, false FROM invoices
)
WHERE country IS NOT NULL AND invoice_no IS NOT NULL
GROUP BY country, invoice_no
