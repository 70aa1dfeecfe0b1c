-- The clean invoice lines with their date as a date, or null if it is not a real one.
SELECT *, CASE WHEN regexp_full_match(invoice_date, '\d{8}')
    THEN try_strptime(invoice_date, '%Y%m%d')::DATE END AS invoice_day
FROM clean_invoices
