WITH lines AS (
    SELECT *,
        CASE country
            WHEN 'PE' THEN left(hts_gts, 8) WHEN 'CO' THEN regexp_replace(hts_gts, '\.[^.]*$', '') ELSE hts_gts
        END AS hts,
        if(country = 'CL' AND hts_gts IN (
            '84439930', '84439990', '84717000', '84718000', '85044000', '85285230', '90138000'
        ), 'special', 'general') AS tariff,
        if(tariff = 'special', ship_ref, '') AS route
    FROM align_lines
    WHERE invoice_row_id IS NOT NULL
), rates AS (
    SELECT country, hts, 'general' AS tariff, '' AS route, duty_rate, vat_rate FROM usable_tariffs
    UNION
    SELECT country, hts, 'special', ship_ref, duty_rate, vat_rate
    FROM special_tariffs WHERE COLUMNS(*) IS NOT NULL
)
SELECT country, invoice_no, product_no, occurrence, hts_gts, ship_ref, duty_rate AS duty_rate_gts,
    vat_rate AS vat_rate_gts, tariff
FROM lines LEFT JOIN rates USING (country, hts, tariff, route)
