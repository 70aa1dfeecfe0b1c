WITH numbered AS (
    SELECT country, product_no, row_number() OVER (PARTITION BY country ORDER BY min(row_id)) AS place
    FROM stage_invoices
    WHERE in_period AND product_no IS NOT NULL
    GROUP BY country, product_no
)
SELECT country, ((place - 1) // 400)::INT AS batch_no, count(*)::INT AS product_count,
    string_agg(product_no, chr(10) ORDER BY place) AS products
FROM numbered
GROUP BY ALL
