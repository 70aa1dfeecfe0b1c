SELECT staged_table, country, count(*) AS row_count, count(DISTINCT invoice_no) AS invoice_count,
    sum(line_amount)::DECIMAL(26, 4) AS line_amount
FROM (
    SELECT 'declarations_all' AS staged_table, country, invoice_no, line_amount FROM stage_declarations
    UNION ALL
    SELECT 'declarations_period', country, invoice_no, line_amount FROM stage_declarations WHERE in_period
    UNION ALL
    SELECT 'invoices_all', country, invoice_no, line_amount
    FROM invoices SEMI JOIN audited_countries USING (country)
    UNION ALL
    SELECT 'invoices_period', country, invoice_no, line_amount FROM stage_invoices WHERE in_period
)
GROUP BY ALL
