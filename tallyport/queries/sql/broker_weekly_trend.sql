WITH weeks AS (
    SELECT b.country, vendor_code, date_trunc('week', b.entry_date)::DATE AS week_start,
        count(*) AS line_count,
        count(*) FILTER (list_has_any(verdicts, ['Different', 'Blanks in Cusres'])) AS faulty_lines,
        faulty_lines / line_count AS faulty_share
    FROM monthly_broker_lines b
    JOIN latest_month USING (month_start)
    JOIN declarations ON row_id = declared_row_id
    GROUP BY 1, 2, 3
)
SELECT w.*, p.faulty_share AS previous_share
FROM weeks w
LEFT JOIN weeks p ON p.country = w.country AND p.vendor_code IS NOT DISTINCT FROM w.vendor_code
    AND p.week_start = w.week_start - 7
