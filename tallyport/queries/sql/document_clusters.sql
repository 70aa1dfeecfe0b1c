WITH RECURSIVE mentions AS (
    SELECT * FROM (
        SELECT country, invoice_no, 'entry ' || entry_no AS link FROM filled_declarations
        UNION
        SELECT country, invoice_no, 'delivery ' || delivery_id FROM invoices
    )
    WHERE country IS NOT NULL AND invoice_no IS NOT NULL
), neighbours AS (
    SELECT DISTINCT country, a.invoice_no AS reached, b.invoice_no AS further
    FROM mentions a JOIN mentions b USING (country, link)
), reach AS (
    SELECT country, invoice_no, invoice_no AS reached FROM mentions
    UNION
    SELECT country, invoice_no, further FROM reach JOIN neighbours USING (country, reached)
)
SELECT country, invoice_no, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY ALL
