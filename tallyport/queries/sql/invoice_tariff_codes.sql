-- The audited countries' invoice lines, with the code each is looked up by and whether it is found.
WITH coded AS (
    SELECT *, CASE
        WHEN hts = '' THEN NULL
        WHEN country = 'PE' THEN left(hts, 8)
        WHEN country = 'CO' THEN regexp_replace(hts, '\.[^.]*$', '')
        ELSE hts
    END AS code
    FROM invoices SEMI JOIN audited_countries USING (country)
)
SELECT *, EXISTS (SELECT 1 FROM usable_tariffs t WHERE t.country = c.country AND t.hts = code) AS has_tariff
FROM coded c
