WITH d AS (
    SELECT country, invoice_no, product_no, sum(trunc(round(quantity, 1)))::BIGINT AS declared_quantity,
        count(DISTINCT entry_no) AS entry_count, count(DISTINCT source_file) AS file_count
    FROM dated_declarations
    GROUP BY ALL
), g AS (
    SELECT country, invoice_no, product_no, sum(quantity)::BIGINT AS invoiced_quantity
    FROM clean_invoices SEMI JOIN audited_countries USING (country)
    GROUP BY ALL
)
SELECT country, invoice_no, product_no, declared_quantity, invoiced_quantity,
    declared_quantity - invoiced_quantity AS excess, entry_count, file_count
FROM d JOIN g USING (country, invoice_no, product_no)
WHERE excess > 0
