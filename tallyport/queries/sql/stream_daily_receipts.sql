SELECT country, received_at::DATE AS received_on, count(*) AS notice_count,
    count(*) FILTER (incoterm = 'DDP') AS ddp_count, max(received_at) AS last_received_at
FROM union_shipment_feeds
WHERE feed = 'b' AND incoterm IN ('DAP', 'DDP')
GROUP BY ALL
