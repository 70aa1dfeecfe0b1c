SELECT country, delivery_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
    first(feed ORDER BY received_at, feed) AS first_feed, count(DISTINCT feed) = 2 AS in_both
FROM union_shipment_feeds
WHERE country IS NOT NULL AND delivery_id IS NOT NULL
GROUP BY ALL
