WITH d AS (
    SELECT country, invoice_no, product_no, count(*) AS lines, sum(trunc(round(quantity, 1))) AS units,
        sum(line_amount) AS amount
    FROM dated_declarations
    WHERE in_period
    GROUP BY ALL
    HAVING count(quantity) = lines AND count(line_amount) = lines
), g AS (
    SELECT country, invoice_no, product_no, count(*) AS lines, sum(quantity) AS units,
        sum(line_amount) AS amount
    FROM clean_invoices SEMI JOIN audited_countries USING (country)
    GROUP BY ALL
    HAVING count(quantity) = lines AND count(line_amount) = lines
)
SELECT country, invoice_no, product_no, d.lines AS declared_lines, g.lines AS invoiced_lines,
    g.units::BIGINT AS quantity, (d.amount - g.amount)::DECIMAL(26, 4) AS amount_gap
FROM d JOIN g USING (country, invoice_no, product_no, units)
WHERE d.lines != g.lines AND abs(amount_gap) < 10
