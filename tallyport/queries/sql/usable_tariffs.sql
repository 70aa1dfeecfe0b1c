-- The complete tariff rows, repeats included, with each code in the form that is looked up.
SELECT * REPLACE (
    CASE country WHEN 'PE' THEN left(hts, 8) WHEN 'CO' THEN regexp_replace(hts, '\.[^.]*$', '') ELSE hts END
    AS hts)
FROM tariffs
WHERE COLUMNS(*) IS NOT NULL
