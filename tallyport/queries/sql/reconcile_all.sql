SELECT * EXCLUDE (month_start) FROM monthly_report_lines SEMI JOIN latest_month USING (month_start)
