-- The rows of every month that brokers see, with their verdicts as a list in report order.
SELECT *, list_value(*COLUMNS('^compare_')) AS verdicts
FROM monthly_report_lines
WHERE COLUMNS('^compare_') NOT IN ('Blanks in GTS', 'Zero in GTS', 'Error GTS')
