WITH sightings AS (
    SELECT country, product_no, exported_at, arg_min(master_hts, recency) AS master_hts
    FROM classified_products
    GROUP BY ALL
), changes AS (
    SELECT * FROM sightings
    QUALIFY master_hts IS DISTINCT FROM lag(master_hts) OVER (PARTITION BY country, product_no ORDER BY exported_at)
)
SELECT country, product_no, (row_number() OVER history)::INT AS version_no, master_hts,
    exported_at AS valid_from, lead(exported_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY country, product_no ORDER BY exported_at)
