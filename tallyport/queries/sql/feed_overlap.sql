SELECT country, delivery_id, count(*) FILTER (feed = 'a') AS rows_a, count(*) FILTER (feed = 'b') AS rows_b,
    min(received_at) FILTER (feed = 'a') AS first_a, min(received_at) FILTER (feed = 'b') AS first_b,
    CASE
        WHEN rows_b = 0 THEN 'only_a'
        WHEN rows_a = 0 THEN 'only_b'
        WHEN first_a::DATE = first_b::DATE THEN 'same_day'
        ELSE 'other_day'
    END AS status
FROM union_shipment_feeds
WHERE country IS NOT NULL AND delivery_id IS NOT NULL
GROUP BY country, delivery_id
