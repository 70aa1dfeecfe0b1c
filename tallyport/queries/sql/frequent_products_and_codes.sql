SELECT field, code, count(*) AS line_count, (sum(count(*)) OVER (PARTITION BY field))::BIGINT AS total_lines
FROM (
    SELECT unnest(['product_no', 'hts']) AS field,
        unnest([product_no, left(replace(hts, '.', ''), 6)]) AS code
    FROM typed_declarations
)
WHERE code IS NOT NULL
GROUP BY field, code
QUALIFY line_count * 100 >= total_lines
