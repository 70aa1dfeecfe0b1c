SELECT row_id,
    unnest(list_where(
        ['ddp', 'zero_amount', 'no_amount', 'no_origin', 'no_hts', 'no_tariff'],
        [coalesce(found, false) FOR found IN [
            incoterm = 'DDP',
            0 IN (line_amount, unit_price, invoice_total),
            line_amount + unit_price + invoice_total IS NULL,
            coalesce(origin, '') = '',
            code IS NULL,
            code IS NOT NULL AND NOT has_tariff]])) AS fault,
    country, invoice_no, product_no
FROM invoice_tariff_codes
