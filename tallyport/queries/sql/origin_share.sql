WITH origins AS (
    SELECT entry_no, country_origin_gts AS origin, count(*) AS line_count, sum(a) AS amount,
        sum(sum(a)) OVER (PARTITION BY entry_no) AS whole
    FROM rounded_pairs
    WHERE country = 'CL' AND field = 'line_amount' AND entry_no IS NOT NULL AND a IS NOT NULL
    GROUP BY entry_no, origin
)
SELECT * EXCLUDE (whole), if(whole = 0, 0, amount::DOUBLE / whole::DOUBLE) AS share,
    2 * amount * sign(whole) > abs(whole) AS dominant
FROM origins
