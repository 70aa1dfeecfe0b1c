SELECT month_start, country, criterion, check_no,
    count(*) FILTER (verdicts[check_no] = 'Equal') AS equal,
    count(*) FILTER (verdicts[check_no] = 'Different') AS different,
    count(*) FILTER (verdicts[check_no] = 'Blanks in Cusres') AS blanks_in_cusres,
    count(*) FILTER (verdicts[check_no] = 'Blanks in GTS') AS blanks_in_gts,
    count(*) FILTER (verdicts[check_no] = 'Blanks in class') AS blanks_in_class,
    count(*) FILTER (verdicts[check_no] = 'SYSTEM') AS system_pairs,
    count(declared_row_id) AS total_rows
FROM (SELECT DISTINCT date_trunc('month', entry_date)::DATE AS month_start FROM dated_declarations)
JOIN audited_countries ON true
JOIN check_names ON true
LEFT JOIN monthly_broker_lines USING (month_start, country)
GROUP BY ALL
