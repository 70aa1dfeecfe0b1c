SELECT row_id, source_file,
    last_value(COLUMNS('^(country|entry_no|entry_date|end_user|invoice_no)$') IGNORE NULLS)
        OVER (PARTITION BY source_file ORDER BY row_id) AS "\1"
FROM declarations
