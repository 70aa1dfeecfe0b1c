-- The pairs of every month with their rates and expected taxes, rounded as reported.
WITH coded AS (
    SELECT * EXCLUDE (hts_gts, hts_cusres, master_hts), hts_gts AS whole_code,
        CASE
            WHEN country IN ('CL', 'PE') THEN left(COLUMNS('^(hts_gts|hts_cusres|master_hts)$'), 8)
            WHEN country = 'CO'
                THEN regexp_replace(COLUMNS('^(hts_gts|hts_cusres|master_hts)$'), '\.[^.]*$', '')
            ELSE COLUMNS('^(hts_gts|hts_cusres|master_hts)$')
        END AS "\1"
    FROM monthly_pairs
), keyed AS (
    SELECT * REPLACE (if(country = 'AR', replace(hts_cusres, '.', ''), hts_cusres) AS hts_cusres),
        if(country = 'CL', whole_code, hts_gts) AS hts,
        coalesce(country = 'CL' AND whole_code IN (
            '84439930', '84439990', '84717000', '84718000', '85044000', '85285230', '90138000'
        ), false) AS special
    FROM coded
), rated AS (
    SELECT * FROM keyed LEFT JOIN (SELECT DISTINCT * FROM usable_tariffs) USING (country, hts)
    WHERE NOT special
    UNION ALL BY NAME
    SELECT * FROM keyed
    LEFT JOIN (SELECT DISTINCT * FROM special_tariffs WHERE COLUMNS(*) IS NOT NULL)
        USING (country, hts, ship_ref)
    WHERE special
), levied AS (
    SELECT *, (line_amount_gts + fee)::DECIMAL(38, 4) AS base,
        CASE WHEN country = 'AR' AND hts_gts = '85285220000F' AND hts_cusres = '84714900200J'
            THEN (SELECT min([duty_rate, vat_rate]) FROM usable_tariffs
                WHERE country = 'AR' AND hts = '84714900200J')
            ELSE [duty_rate, vat_rate]
        END AS rates
    FROM rated
), taxed AS (
    SELECT * REPLACE (
            total_inv_amt_gts::DECIMAL(38, 4) * if(country = 'MX', fx, 1) AS total_inv_amt_gts),
        base * rates[1] * if(country = 'CO', fx, 1) AS duty_gts,
        CASE country
            WHEN 'CO' THEN (base * rates[1] * fx + line_amount_gts::DECIMAL(38, 4) * fx + fee) * rates[2]
            ELSE (base * rates[1] + base) * rates[2] * if(country = 'MX', fx, 1)
        END AS vat_gts
    FROM levied
), listed AS (
    SELECT *, [
        if(abs(x) % 0.2 = 0.05, trunc(x, 1), round(x, 1))::DECIMAL(24, 1)
        FOR x IN [
            line_amount_gts, line_amount_cusres, total_inv_amt_gts::DECIMAL(38, 22),
            total_inv_amt_cusres, statistical_value, duty_gts::DECIMAL(38, 22), duty_cusres, vat_gts,
            vat_cusres, line_qty_cusres, unit_price_gts, unit_price_cusres, fee, fx]] AS r
    FROM taxed
), rounded AS (
    SELECT * REPLACE (
            r[1] AS line_amount_gts, r[2] AS line_amount_cusres, r[3] AS total_inv_amt_gts,
            r[4] AS total_inv_amt_cusres, r[5] AS statistical_value, r[6] AS duty_gts,
            r[7] AS duty_cusres, r[8] AS vat_gts, r[9] AS vat_cusres,
            trunc(r[10])::BIGINT AS line_qty_cusres, r[11] AS unit_price_gts,
            r[12] AS unit_price_cusres, r[13] AS fee),
        country = 'CO' AND hts_gts IN ('8471490000', '8471300000')
            AND coalesce(r[11] * r[14] < 1900200, true) AS exempt
    FROM listed
)
SELECT * EXCLUDE (whole_code, hts, special, duty_rate, vat_rate, base, rates, r, exempt)
        REPLACE (if(exempt, 0, vat_gts) AS vat_gts),
    duty_rate AS duty_rate_gts, if(exempt, 0, vat_rate)::DECIMAL(7, 6) AS vat_rate_gts
FROM rounded
