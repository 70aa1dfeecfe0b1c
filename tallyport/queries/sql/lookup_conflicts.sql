SELECT lookup, country, code, ship_ref, count(DISTINCT value) AS value_count, count(*) AS row_count
FROM (
    SELECT 'origin' AS lookup, NULL AS country, origin AS code, NULL AS ship_ref, [mapped_origin] AS value
    FROM origin_map WHERE origin IS NOT NULL
    UNION ALL
    SELECT 'tariff', country, hts, NULL, [duty_rate, vat_rate]::VARCHAR[] FROM usable_tariffs
    UNION ALL
    SELECT 'special', country, hts, ship_ref, [duty_rate, vat_rate]::VARCHAR[]
    FROM special_tariffs WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'classification', country, product_no, NULL, [master_hts] FROM read_classification
)
GROUP BY ALL
HAVING value_count > 1
