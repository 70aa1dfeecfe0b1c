WITH cleaned AS (
    SELECT m.* REPLACE (
        nullif(country_origin_gts, '') AS country_origin_gts,
        nullif(mapped_origin, '') AS country_origin_cusres,
        regexp_replace(regexp_replace(currency_gts, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '^US Dollar$', 'USD')
            AS currency_gts,
        nullif(if(country = 'PE', left(hts_gts, 8), hts_gts), '') AS hts_gts,
        CASE
            WHEN hts_cusres = '' THEN NULL
            WHEN country = 'PE' THEN left(hts_cusres, 8)
            WHEN country = 'AR' THEN replace(hts_cusres, '.', '')
            ELSE hts_cusres
        END AS hts_cusres)
    FROM match_lines_basic m LEFT JOIN (SELECT DISTINCT * FROM origin_map) ON origin = country_origin_cusres
), rated AS (
    SELECT c.*, duty_rate, vat_rate, (line_amount_gts + fee)::DECIMAL(38, 4) AS base
    FROM cleaned c
    LEFT JOIN (
        SELECT DISTINCT * REPLACE (if(country = 'PE', left(hts, 8), hts) AS hts)
        FROM tariffs
        WHERE COLUMNS(*) IS NOT NULL
    ) t ON t.country = c.country AND hts = hts_gts
), rounded AS (
    SELECT *, [
        if(abs(x) % 0.02 = 0.005, trunc(x, 2), round(x, 2))::DECIMAL(24, 2)
        FOR x IN [
            line_amount_gts, line_amount_cusres, total_inv_amt_gts, total_inv_amt_cusres, duty_rate,
            duty_rate_cusres, (base * duty_rate)::DECIMAL(38, 22), duty_cusres, vat_rate, vat_rate_cusres,
            (base * duty_rate + base) * vat_rate * if(country = 'CO', fx, 1), vat_cusres, line_qty_gts,
            line_qty_cusres, unit_price_gts, unit_price_cusres, statistical_value, fee]] AS r
    FROM rated
), graded AS (
    SELECT *, [
        CASE WHEN same THEN 'Equal' WHEN NOT same THEN 'Different' ELSE 'Blanks' END
        FOR same IN [
            product_number_gts = product_number_cusres, country_origin_gts = country_origin_cusres,
            incoterms_gts = incoterms_cusres, currency_gts = currency_cusres, hts_gts = hts_cusres,
            r[1] = r[2], r[3] = r[4], r[5] = r[6], r[7] = r[8], r[9] = r[10], r[11] = r[12],
            r[13] = r[14], r[15] = r[16]]] AS v
    FROM rounded
)
SELECT country, entry_no, invoice_date, invoice_number_gts, invoice_number_cusres,
    product_number_gts, product_number_cusres, v[1] AS compare_product_number,
    country_origin_gts, country_origin_cusres, v[2] AS compare_country_origin,
    incoterms_gts, incoterms_cusres, v[3] AS compare_incoterms,
    currency_gts, currency_cusres, v[4] AS compare_currency,
    hts_gts, hts_cusres, v[5] AS compare_hts,
    r[1] AS line_amount_gts, r[2] AS line_amount_cusres, v[6] AS compare_line_amount,
    r[3] AS total_inv_amt_gts, r[4] AS total_inv_amt_cusres, v[7] AS compare_total_inv_amt,
    r[17] AS statistical_value,
    r[5] AS duty_rate_gts, r[6] AS duty_rate_cusres, v[8] AS compare_duty_rate,
    r[7] AS duty_gts, r[8] AS duty_cusres, v[9] AS compare_duty,
    r[9] AS vat_rate_gts, r[10] AS vat_rate_cusres, v[10] AS compare_vat_rate,
    r[11] AS vat_gts, r[12] AS vat_cusres, v[11] AS compare_vat,
    r[13] AS line_qty_gts, r[14] AS line_qty_cusres, v[12] AS compare_line_qty,
    r[15] AS unit_price_gts, r[16] AS unit_price_cusres, v[13] AS compare_unit_price,
    r[18] AS fee, invoice_row_id, declared_row_id
FROM graded
