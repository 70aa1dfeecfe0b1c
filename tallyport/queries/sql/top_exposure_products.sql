WITH products AS (
    SELECT country, product_number_cusres AS product_no, count(*) AS line_count,
        count(DISTINCT entry_no) AS entry_count, sum(abs(duty_gts - duty_cusres)) AS duty_gap
    FROM broker_report
    WHERE compare_duty = 'Different'
    GROUP BY ALL
)
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY duty_gap DESC, product_no))::INT AS gap_rank,
    * EXCLUDE (country), duty_gap::DOUBLE / sum(duty_gap) OVER (PARTITION BY country) AS gap_share
FROM products
QUALIFY gap_rank <= 20
