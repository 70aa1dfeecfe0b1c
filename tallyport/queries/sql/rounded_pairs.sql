-- The amounts of the aligned pairs, rounded half to even: a tie after an even digit is cut off.
WITH amounts AS (
    SELECT country, invoice_no, product_no, occurrence, entry_no, country_origin_gts, field,
        if(abs(a) % 0.2 = 0.05, trunc(a, 1), round(a, 1))::DECIMAL(24, 1) AS a,
        if(abs(b) % 0.2 = 0.05, trunc(b, 1), round(b, 1))::DECIMAL(24, 1) AS b
    FROM (
        SELECT *, 'line_amount' AS field, line_amount_gts AS a, line_amount_cusres AS b FROM align_lines
        UNION ALL
        SELECT *, 'unit_price', unit_price_gts, unit_price_cusres FROM align_lines
    )
)
SELECT * FROM amounts
