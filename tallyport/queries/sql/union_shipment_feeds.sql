WITH stacked AS (
    SELECT 'a' AS feed,
        CASE country_name
            WHEN 'Argentina' THEN 'AR' WHEN 'Chile' THEN 'CL' WHEN 'Colombia' THEN 'CO'
            WHEN 'Mexico' THEN 'MX' WHEN 'Peru' THEN 'PE' ELSE country_name
        END AS country,
        bill_no AS airway_bill, delivery_no AS delivery_id, received AS received_at, incoterm
    FROM (SELECT DISTINCT * FROM shipments_a)
    UNION ALL BY NAME
    SELECT DISTINCT 'b' AS feed, * FROM shipments_b
), typed AS (
    SELECT * REPLACE (
        regexp_replace(delivery_id, '\.0$', '') AS delivery_id,
        try_strptime(received_at, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS received_at)
    FROM stacked
    WHERE regexp_full_match(received_at, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
)
SELECT * FROM typed WHERE received_at IS NOT NULL
