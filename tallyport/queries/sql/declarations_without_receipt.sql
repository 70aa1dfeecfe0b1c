WITH declared AS (
    SELECT country, invoice_no, min(entry_date) AS entry_date
    FROM dated_declarations SEMI JOIN audited_countries USING (country)
    WHERE in_period AND invoice_no IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, count(DISTINCT g.delivery_id) AS delivery_count, count(DISTINCT s.delivery_id) AS received_count,
    CASE
        WHEN count(g.row_id) = 0 THEN 'no_invoice'
        WHEN delivery_count = 0 THEN 'no_delivery'
        WHEN received_count = 0 THEN 'not_received'
        ELSE 'partly_received'
    END AS status
FROM declared d
LEFT JOIN invoices g ON g.country = d.country AND g.invoice_no = d.invoice_no
LEFT JOIN feed_overlap s ON s.country = d.country AND s.delivery_id = g.delivery_id
GROUP BY d.country, d.invoice_no, d.entry_date
HAVING delivery_count = 0 OR received_count < delivery_count
