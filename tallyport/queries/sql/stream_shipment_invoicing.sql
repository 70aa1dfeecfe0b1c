SELECT country, delivery_id, min(received_at) AS received_at, count(DISTINCT invoice_no) AS invoice_count,
    min(invoice_no) AS first_invoice_no, if(invoice_count = 0, 'MISSING IN GTS', 'INVOICED') AS status
FROM union_shipment_feeds s LEFT JOIN invoices USING (country, delivery_id)
WHERE feed = 'b' AND s.incoterm IN ('DAP', 'DDP') AND country IS NOT NULL AND delivery_id IS NOT NULL
GROUP BY country, delivery_id
