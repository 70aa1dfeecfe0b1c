WITH graded AS (
    SELECT *, [
        CASE
            WHEN v[1] = 'DDP' THEN 'Error GTS'
            WHEN nullif(v[1], 'Blank') IS NOT NULL AND nullif(v[2], 'Blank') IS NULL THEN 'Blanks in Cusres'
            WHEN nullif(v[1], 'Blank') IS NULL AND nullif(v[2], 'Blank') IS NOT NULL THEN 'Blanks in GTS'
            WHEN v[1] != v[2] THEN 'Different'
            ELSE 'Equal'
        END
        FOR v IN [
            [product_number_gts, product_number_cusres], [country_origin_gts, country_origin_cusres],
            [incoterms_gts, incoterms_cusres], [currency_gts, currency_cusres]]] AS verdicts
    FROM align_lines
)
SELECT country, invoice_no, product_no, occurrence, verdicts[1] AS compare_product_number,
    verdicts[2] AS compare_country_origin, verdicts[3] AS compare_incoterms,
    verdicts[4] AS compare_currency
FROM graded
