WITH origins AS (
    SELECT country, entry_no, country_origin_gts AS origin, sum(line_amount_gts) AS part,
        sum(part) OVER (PARTITION BY entry_no) AS whole
    FROM (
        SELECT country, entry_no, country_origin_gts, a AS line_amount_gts FROM rounded_pairs
        WHERE country = 'CL' AND field = 'line_amount'
    )
    GROUP BY country, entry_no, origin
)
SELECT country, entry_no, origin, part::DOUBLE / whole::DOUBLE AS share
FROM origins
WHERE 2 * part * sign(whole) > abs(whole)
QUALIFY row_number() OVER (PARTITION BY entry_no ORDER BY origin DESC NULLS LAST) = 1
