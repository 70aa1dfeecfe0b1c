WITH taxed AS (
    SELECT p.*, (a.line_amount_gts + a.fee)::DECIMAL(38, 4) AS base,
        [base * duty_rate_gts * 1.000000, (base * duty_rate_gts + base) * vat_rate_gts] AS taxes
    FROM priced_pairs p JOIN align_lines a USING (country, invoice_no, product_no, occurrence)
    WHERE country = 'AR' AND p.hts_gts = '85285220000F' AND p.hts_cusres = '84714900200J'
), rounded AS (
    SELECT *, [if(abs(x) % 0.2 = 0.05, trunc(x, 1), round(x, 1))::DECIMAL(24, 1) FOR x IN taxes] AS r
    FROM taxed
)
SELECT country, invoice_no, product_no, occurrence, hts_gts, hts_cusres, r[1] AS tariff_duty,
    r[2] AS tariff_vat, duty_gts, vat_gts
FROM rounded
