WITH lines AS (
    SELECT d.*, date_trunc('month', entry_date)::DATE AS month_start,
        left(replace(hts, '.', ''), 4) AS heading
    FROM typed_declarations d
    WHERE country IS NOT NULL AND entry_date IS NOT NULL
)
SELECT CASE grouping(month_start, heading) WHEN 0 THEN 'heading' WHEN 1 THEN 'month' ELSE 'country' END
        AS grain,
    country, month_start, heading, count(*) AS line_count, count(DISTINCT entry_no) AS entry_count,
    sum(line_amount)::DECIMAL(26, 4) AS line_amount, sum(duty)::DECIMAL(26, 4) AS duty,
    sum(vat)::DECIMAL(26, 4) AS vat
FROM lines
GROUP BY country, ROLLUP (month_start, heading)
