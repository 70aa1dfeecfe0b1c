-- The period's lines of both sides in the audited countries, once each.
SELECT 'declared' AS side, row_id, country, invoice_no, product_no, line_amount
FROM dated_declarations SEMI JOIN audited_countries USING (country)
WHERE in_period
UNION
SELECT 'invoiced', row_id, country, invoice_no, product_no, line_amount FROM stage_invoices WHERE in_period
