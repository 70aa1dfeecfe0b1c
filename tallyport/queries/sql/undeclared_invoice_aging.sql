SELECT country, invoice_no, min(invoice_day) AS invoice_date,
    (DATE '2021-08-01' - min(invoice_day))::INT AS age_days, count(*) AS line_count,
    sum(line_amount)::DECIMAL(26, 4) AS line_amount,
    coalesce(invoice_no IN (SELECT invoice_no FROM filled_declarations WHERE country IS NOT NULL), false)
        AS declared_elsewhere
FROM dated_invoices
JOIN audited_countries USING (country)
ANTI JOIN filled_declarations USING (country, invoice_no)
WHERE invoice_no IS NOT NULL
GROUP BY country, invoice_no
