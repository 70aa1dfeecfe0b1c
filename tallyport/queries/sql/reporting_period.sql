WITH scoped AS (
    SELECT 'ALL' AS scope, entry_date FROM dated_declarations
    UNION ALL
    SELECT country, entry_date FROM dated_declarations SEMI JOIN audited_countries USING (country)
), latest AS (
    SELECT * FROM scoped
    QUALIFY date_trunc('month', entry_date) = date_trunc('month', max(entry_date) OVER (PARTITION BY scope))
)
SELECT scope, min(entry_date) AS period_start, max(entry_date) AS period_end, count(*) AS line_count,
    printf('%02d', week(max(entry_date))) AS week,
    strftime(min(entry_date), '%d.%m.%Y') || ' al ' || strftime(max(entry_date), '%d.%m.%Y') AS label
FROM latest
GROUP BY scope
