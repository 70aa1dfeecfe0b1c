-- Every raw line with its headers filled down and Peru's code unified.
SELECT d.* REPLACE (
    if(f.country = 'PER', 'PE', f.country) AS country, f.entry_no AS entry_no,
    f.entry_date AS entry_date, f.end_user AS end_user, f.invoice_no AS invoice_no)
FROM declarations d JOIN forward_fill f USING (row_id)
