WITH taxed AS (
    SELECT a.* REPLACE (regexp_replace(a.hts_gts, '\.[^.]*$', '') AS hts_gts),
        ((line_amount_gts + fee)::DECIMAL(38, 4) * duty_rate_gts * fx
            + line_amount_gts::DECIMAL(38, 4) * fx + fee) * vat_rate_gts AS vat
    FROM align_lines a JOIN attach_tariff USING (country, invoice_no, product_no, occurrence)
    WHERE country = 'CO'
), rounded AS (
    SELECT *, [
        if(abs(x) % 0.2 = 0.05, trunc(x, 1), round(x, 1))::DECIMAL(24, 1) FOR x IN [unit_price_gts, fx, vat]
    ] AS r
    FROM taxed
)
SELECT country, invoice_no, product_no, occurrence, hts_gts, unit_price_gts, fx, r[3] AS tariff_vat, vat_cusres
FROM rounded
WHERE hts_gts IN ('8471490000', '8471300000') AND coalesce(r[1] * r[2] < 1900200, true)
