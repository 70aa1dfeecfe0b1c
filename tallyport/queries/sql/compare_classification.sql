WITH cut AS (
    SELECT *, [
        CASE
            WHEN country IN ('CL', 'PE') THEN left(code, 8)
            WHEN country = 'CO' THEN regexp_replace(code, '\.[^.]*$', '')
            ELSE code
        END FOR code IN [hts, master_hts]] AS v
    FROM stage_invoices
    WHERE in_period
)
SELECT row_id, country, product_no, hts, master_hts,
    CASE
        WHEN v[1] IS NOT NULL AND v[2] IS NULL THEN 'Blanks in class'
        WHEN v[1] IS NULL AND v[2] IS NOT NULL THEN 'Blanks in GTS'
        WHEN v[1] IS NOT DISTINCT FROM v[2] THEN 'Equal'
        WHEN country = 'PE' AND TRY_CAST(v[1] AS DOUBLE) = TRY_CAST(v[2] AS DOUBLE)
            AND regexp_full_match(v[1] || '|' || v[2] || '|', '( *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *\|){2}')
            THEN 'Equal'
        ELSE 'Different'
    END AS compare_hts_class
FROM cut
