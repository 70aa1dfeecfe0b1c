WITH patterns AS (
    SELECT country, list_where(names, [v IN ('Different', 'Blanks in Cusres') FOR v IN verdicts]) AS failed
    FROM monthly_broker_lines
    JOIN latest_month USING (month_start)
    JOIN (SELECT list(criterion ORDER BY check_no) AS names FROM check_names) ON true
)
SELECT country, coalesce(array_to_string(failed, ', '), '') AS failed_checks,
    len(failed)::INT AS check_count, count(*) AS line_count,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM patterns
GROUP BY country, failed
