-- The invoice lines of all countries, with their text in comparable form.
SELECT * REPLACE (
    regexp_replace(regexp_replace(product_no, '#[^#]*$', ''), ' [^ ]*$', '') AS product_no,
    nullif(origin, '') AS origin,
    regexp_replace(regexp_replace(currency, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '^US Dollar$', 'USD') AS currency,
    nullif(hts, '') AS hts,
    TRY_CAST(regexp_extract(quantity, '^[\s\pZ]*([+-]?\d+)(\.[^.]*|[\s\pZ]*)$', 1) AS BIGINT) AS quantity)
FROM invoices
