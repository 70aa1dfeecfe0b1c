SELECT country, entry_no, count(*) AS line_count, count(DISTINCT source_file) AS file_count,
    count(DISTINCT [end_user]) AS end_user_count, count(DISTINCT invoice_no) AS invoice_count,
    string_agg(DISTINCT invoice_no, ', ' ORDER BY invoice_no) AS invoice_list
FROM filled_declarations
WHERE country IS NOT NULL AND entry_no IS NOT NULL
GROUP BY ALL
