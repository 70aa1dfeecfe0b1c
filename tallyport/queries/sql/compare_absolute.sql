WITH graded AS (
    SELECT *, CASE
        WHEN a = 0 AND b IS DISTINCT FROM 0 THEN 'Zero in GTS'
        WHEN a IS NOT NULL AND b IS NULL THEN 'Blanks in Cusres'
        WHEN a IS NULL AND b IS NOT NULL THEN 'Blanks in GTS'
        WHEN abs(a - b) >= 10 THEN 'Different'
        ELSE 'Equal'
    END AS verdict
    FROM rounded_pairs
)
SELECT country, invoice_no, product_no, occurrence,
    max(verdict) FILTER (field = 'line_amount') AS compare_line_amount,
    max(verdict) FILTER (field = 'unit_price') AS compare_unit_price
FROM graded
GROUP BY ALL
