WITH bills AS (
    SELECT country, delivery_id, invoice_number_gts AS invoice_no,
        list_distinct(list(nullif(ltrim(airway_bill, '0'), ''))) AS carrier,
        list_distinct(list(nullif(airway_bill_cusres, ''))) AS declared
    FROM shipment_completeness
    WHERE status = 'EQUAL'
    GROUP BY ALL
)
SELECT country, delivery_id, invoice_no, len(carrier) AS carrier_bills, len(declared) AS declared_bills,
    CASE
        WHEN 0 IN (carrier_bills, declared_bills) THEN 'Blanks'
        WHEN list_has_any(carrier, declared) THEN 'Equal'
        ELSE 'Different'
    END AS verdict
FROM bills
