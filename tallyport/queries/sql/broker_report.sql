SELECT * EXCLUDE (month_start, verdicts)
FROM monthly_broker_lines SEMI JOIN latest_month USING (month_start)
