SELECT country, criterion, check_no,
    coalesce(COLUMNS('^(equal|different|blanks_.*|system_pairs|total_rows)$'), 0) AS "\1"
FROM audited_countries
JOIN check_names ON true
LEFT JOIN (SELECT * FROM backfill_scorecards SEMI JOIN latest_month USING (month_start))
    USING (country, criterion, check_no)
