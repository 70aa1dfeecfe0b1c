WITH published AS (
    SELECT 'full' AS audience, country, 'lines' AS report, invoice_number_gts FROM reconcile_all
    UNION ALL
    SELECT 'broker', country, 'lines', invoice_number_gts FROM broker_report
    UNION ALL
    SELECT unnest(['full', 'broker']), country, 'shipments', invoice_number_gts FROM shipment_completeness
)
SELECT audience, country, report, count(shown) AS row_count, count(*) FILTER (shown = 'Blank') AS blank_rows
FROM audited_countries
JOIN (SELECT unnest(['full', 'broker']) AS audience) ON true
JOIN (SELECT unnest(['lines', 'shipments']) AS report) ON true
LEFT JOIN (SELECT *, coalesce(invoice_number_gts, 'Blank') AS shown FROM published)
    USING (audience, country, report)
GROUP BY ALL
