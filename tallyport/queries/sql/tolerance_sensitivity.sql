WITH settings AS (
    SELECT country, 'absolute' AS kind, unnest([1, 5, 10, 50, 100]) AS threshold FROM audited_countries
    UNION ALL
    SELECT country, 'relative', unnest([1, 2, 3, 5, 10]) FROM audited_countries
), tested AS (
    SELECT *, abs(a - b) AS gap,
        if(kind = 'absolute', gap < threshold, gap <= threshold * 0.005 * abs(a + b)) AS passed
    FROM settings LEFT JOIN (SELECT * FROM rounded_pairs WHERE field = 'line_amount') USING (country)
)
SELECT country, kind, threshold, count(gap) AS pair_count, count(*) FILTER (NOT passed) AS flagged_count,
    coalesce(sum(gap) FILTER (passed), 0) AS passed_gap
FROM tested
GROUP BY ALL
