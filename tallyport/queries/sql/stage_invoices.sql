WITH marked AS (
    SELECT *,
        coalesce(invoice_no IN (SELECT invoice_no FROM dated_declarations WHERE in_period), false) AS in_period
    FROM clean_invoices SEMI JOIN audited_countries USING (country)
)
SELECT i.*, master_hts
FROM marked i
LEFT JOIN (SELECT DISTINCT country, product_no, master_hts, true AS in_period FROM read_classification) c
    USING (country, product_no, in_period)
