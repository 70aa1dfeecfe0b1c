SELECT * EXCLUDE (month_start) FROM monthly_pairs SEMI JOIN latest_month USING (month_start)
