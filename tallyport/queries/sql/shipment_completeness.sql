SELECT s.* EXCLUDE (feed), g.delivery_id AS delivery_id_gts, g.invoice_no AS invoice_number_gts,
    ltrim(d.airway_bill, '0') AS airway_bill_cusres, d.invoice_no AS invoice_number_cusres, entry_date,
    CASE
        WHEN g.invoice_no IS NULL THEN 'MISSING IN GTS'
        WHEN d.invoice_no IS NULL THEN 'MISSING IN CUSRES'
        ELSE 'EQUAL'
    END AS status
FROM union_shipment_feeds s
LEFT JOIN (SELECT DISTINCT country, delivery_id, invoice_no FROM invoices) g
    ON g.country = s.country AND g.delivery_id = s.delivery_id
LEFT JOIN (SELECT DISTINCT country, airway_bill, invoice_no, entry_date FROM dated_declarations) d
    ON d.country = s.country AND d.invoice_no = g.invoice_no
WHERE s.country IN (SELECT * FROM audited_countries)
    AND incoterm IN ('DAP', 'DDP')
    AND received_at >= (SELECT period_start::TIMESTAMP FROM reporting_period WHERE scope = 'ALL')
    AND received_at <= (SELECT period_end::TIMESTAMP FROM reporting_period WHERE scope = 'ALL')
