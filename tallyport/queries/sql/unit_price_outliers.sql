SELECT row_id, country, invoice_no, product_no, currency, unit_price,
    quantile_disc(unit_price, 0.5) OVER peers AS median_price, count(*) OVER peers AS peer_count,
    unit_price::DOUBLE / median_price::DOUBLE AS ratio
FROM clean_invoices
WHERE product_no IS NOT NULL AND unit_price > 0
WINDOW peers AS (PARTITION BY product_no, currency)
QUALIFY peer_count >= 5 AND (unit_price > 2 * median_price OR 2 * unit_price < median_price)
