SELECT country, invoice_no, count(*) AS line_count,
    coalesce(sum(line_amount), 0)::DECIMAL(26, 4) AS line_sum,
    min(invoice_total) AS lowest_total, max(invoice_total) AS highest_total,
    CASE
        WHEN lowest_total IS NULL THEN 'no_total'
        WHEN lowest_total != highest_total THEN 'conflicting'
        WHEN abs(line_sum - lowest_total) < 10 THEN 'equal'
        ELSE 'different'
    END AS status
FROM invoices
WHERE country IS NOT NULL AND invoice_no IS NOT NULL
GROUP BY country, invoice_no
