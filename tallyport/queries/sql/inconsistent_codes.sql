WITH codes AS (
    SELECT country, product_no,
        CASE country
            WHEN 'AR' THEN replace(hts, '.', '') WHEN 'CO' THEN regexp_replace(hts, '\.[^.]*$', '')
            WHEN 'MX' THEN hts ELSE left(hts, 8)
        END AS code,
        count(*) AS lines
    FROM dated_declarations SEMI JOIN audited_countries USING (country)
    WHERE hts IS NOT NULL AND product_no != 'Blank'
    GROUP BY ALL
)
SELECT country, product_no, count(*) AS code_count, sum(lines)::BIGINT AS line_count,
    first(code ORDER BY lines DESC, code) AS usual_hts, line_count - max(lines) AS deviating_lines
FROM codes
GROUP BY country, product_no
HAVING code_count > 1
