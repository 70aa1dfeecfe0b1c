WITH lines AS (
    SELECT t.*, [f.invoice_no, f.product_no, f.hts, f.quantity, f.line_amount, f.duty, f.vat] AS content,
        row_number() OVER (PARTITION BY t.country, t.entry_no, t.source_file, content) AS copy_no
    FROM typed_declarations t JOIN filled_declarations f USING (row_id)
    WHERE t.country IS NOT NULL AND t.entry_no IS NOT NULL
), filings AS (
    SELECT country, entry_no, source_file, list({content: content, copy_no: copy_no}::VARCHAR) AS contents,
        coalesce(sum(COLUMNS('^(line_amount|duty|vat)$')), 0) AS "\1",
        (row_number() OVER (PARTITION BY country, entry_no ORDER BY min(row_id)))::INT AS filing_no
    FROM lines
    GROUP BY country, entry_no, source_file
)
SELECT b.country, b.entry_no, b.filing_no, b.source_file, a.source_file AS previous_file,
    len(b.contents) - len(list_intersect(a.contents, b.contents)) AS lines_added,
    len(a.contents) - len(list_intersect(a.contents, b.contents)) AS lines_removed,
    (b.line_amount - a.line_amount)::DECIMAL(26, 4) AS amount_change,
    (b.duty - a.duty)::DECIMAL(26, 4) AS duty_change, (b.vat - a.vat)::DECIMAL(26, 4) AS vat_change
FROM filings a
JOIN filings b ON a.country = b.country AND a.entry_no = b.entry_no AND a.filing_no + 1 = b.filing_no
