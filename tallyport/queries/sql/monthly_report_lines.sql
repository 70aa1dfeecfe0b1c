-- The line report of all countries, for every month.
WITH summed AS (
    SELECT *,
        sum(line_amount_gts) OVER (PARTITION BY month_start, country, entry_no, country_origin_gts) AS part,
        sum(line_amount_gts) OVER entry AS whole,
        count(DISTINCT [end_user]) OVER entry AS end_user_count,
        sum(total_inv_amt_cusres) OVER (PARTITION BY month_start, country, invoice_number_cusres) AS total
    FROM monthly_priced_pairs
    WINDOW entry AS (PARTITION BY month_start, country, entry_no)
), led AS (
    SELECT *,
        max(coalesce('=' || country_origin_gts, '')) FILTER (2 * part * sign(whole) > abs(whole))
            OVER (PARTITION BY month_start, country, entry_no) AS winner
    FROM summed
), final AS (
    SELECT * REPLACE (
        CASE
            WHEN country != 'CL' OR winner IS NULL OR line_amount_gts IS NULL THEN country_origin_gts
            WHEN winner != '' THEN substr(winner, 2)
        END AS country_origin_gts,
        if(country = 'MX', total, total_inv_amt_cusres)::DECIMAL(24, 1) AS total_inv_amt_cusres)
    FROM led
    WHERE invoice_number_cusres LIKE '9%' OR invoice_number_cusres LIKE 'CR%'
), ruled AS (
    -- "Z" flags an invoiced zero even against a blank, "z" only against a value.
    SELECT *, if(country = 'CL', 'Z relative', 'Z absolute') AS price_rule,
        CASE WHEN country IN ('AR', 'MX') THEN 'z absolute' WHEN country = 'PE' THEN 'exact' ELSE 'relative' END
            AS tax_rule
    FROM final
), graded AS (
    SELECT *,
        [
            CASE
                WHEN v[1] = 'DDP' THEN 'Error GTS'
                WHEN nullif(v[1], 'Blank') IS NOT NULL AND nullif(v[2], 'Blank') IS NULL THEN 'Blanks in Cusres'
                WHEN nullif(v[1], 'Blank') IS NULL AND nullif(v[2], 'Blank') IS NOT NULL THEN 'Blanks in GTS'
                WHEN v[1] != v[2] THEN 'Different'
                ELSE 'Equal'
            END
            FOR v IN [
                [product_number_gts, product_number_cusres], [country_origin_gts, country_origin_cusres],
                [incoterms_gts, incoterms_cusres], [currency_gts, currency_cusres], [hts_gts, hts_cusres]]
        ] AS texts,
        [
            CASE
                WHEN v.rule LIKE 'Z%' AND v.a = 0 AND v.b IS NULL THEN 'Zero in GTS'
                WHEN v.rule ILIKE 'z%' AND v.a = 0 AND v.b != 0 THEN 'Zero in GTS'
                WHEN v.a IS NOT NULL AND v.b IS NULL THEN 'Blanks in Cusres'
                WHEN v.a IS NULL AND v.b IS NOT NULL THEN 'Blanks in GTS'
                WHEN v.a IS NOT DISTINCT FROM v.b THEN 'Equal'
                WHEN v.rule LIKE '%absolute' AND abs(v.a - v.b) < 10 THEN 'Equal'
                WHEN v.rule LIKE '%relative' AND abs(v.a - v.b) <= 0.015 * abs(v.a + v.b) THEN 'Equal'
                ELSE 'Different'
            END
            FOR v IN [
                {a: line_amount_gts, b: line_amount_cusres, rule: price_rule},
                {a: total_inv_amt_gts, b: total_inv_amt_cusres, rule: 'Z absolute'},
                {a: duty_rate_gts, b: duty_rate_cusres, rule: 'exact'},
                {a: duty_gts, b: duty_cusres, rule: tax_rule},
                {a: vat_rate_gts, b: vat_rate_cusres, rule: 'exact'},
                {a: vat_gts, b: vat_cusres, rule: tax_rule},
                {a: line_qty_gts, b: line_qty_cusres, rule: if(country = 'CL', 'absolute', 'exact')},
                {a: unit_price_gts, b: unit_price_cusres, rule: price_rule}]
        ] AS numbers
    FROM ruled
)
SELECT month_start, country, entry_no, end_user, entry_date, invoice_number_gts, invoice_number_cusres,
    product_number_gts, product_number_cusres, texts[1] AS compare_product_number,
    country_origin_gts, country_origin_cusres, texts[2] AS compare_country_origin,
    incoterms_gts, incoterms_cusres, texts[3] AS compare_incoterms,
    currency_gts, currency_cusres, texts[4] AS compare_currency,
    hts_gts, hts_cusres,
    if(country = 'AR' AND hts_gts IN ('85285220000F', '84715010900N') AND hts_cusres = '84714900200J',
        'SYSTEM', texts[5]) AS compare_hts,
    line_amount_gts, line_amount_cusres, numbers[1] AS compare_line_amount,
    total_inv_amt_gts, total_inv_amt_cusres, numbers[2] AS compare_total_inv_amt, statistical_value,
    duty_rate_gts, duty_rate_cusres, numbers[3] AS compare_duty_rate,
    duty_gts, duty_cusres, numbers[4] AS compare_duty,
    vat_rate_gts, vat_rate_cusres, numbers[5] AS compare_vat_rate,
    vat_gts, vat_cusres, numbers[6] AS compare_vat,
    line_qty_gts, line_qty_cusres, numbers[7] AS compare_line_qty,
    unit_price_gts, unit_price_cusres, numbers[8] AS compare_unit_price,
    fee, master_hts,
    CASE
        WHEN hts_gts IS NOT NULL AND master_hts IS NULL THEN 'Blanks in class'
        WHEN hts_gts IS NULL AND master_hts IS NOT NULL THEN 'Blanks in GTS'
        WHEN hts_gts IS NOT DISTINCT FROM master_hts THEN 'Equal'
        WHEN country = 'PE' AND TRY_CAST(hts_gts AS DOUBLE) = TRY_CAST(master_hts AS DOUBLE)
            AND regexp_full_match(hts_gts || '|' || master_hts || '|', '( *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *\|){2}')
            THEN 'Equal'
        ELSE 'Different'
    END AS compare_hts_class,
    if(country = 'CL', ship_ref, NULL) AS ship_ref, end_user_count, declared_row_id
FROM graded
