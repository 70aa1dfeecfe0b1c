WITH lines AS (
    SELECT *, (line_amount + fee)::DECIMAL(38, 4) AS base, base * duty_pct * 0.01 AS plain_duty
    FROM dated_declarations SEMI JOIN audited_countries USING (country)
), rounded AS (
    SELECT *, [
        if(abs(x) % 0.2 = 0.05, trunc(x, 1), round(x, 1))::DECIMAL(24, 1)
        FOR x IN [
            (plain_duty * if(country = 'CO', fx, 1))::DECIMAL(38, 22),
            CASE country
                WHEN 'CO' THEN (plain_duty * fx + line_amount::DECIMAL(38, 4) * fx + fee) * vat_pct * 0.01
                ELSE (plain_duty + base) * vat_pct * 0.01 * if(country = 'MX', fx, 1)
            END,
            duty, vat]] AS r
    FROM lines
)
SELECT row_id, country, entry_no, r[1] AS computed_duty, r[2] AS computed_vat,
    (r[3] - r[1])::DECIMAL(24, 1) AS duty_gap, (r[4] - r[2])::DECIMAL(24, 1) AS vat_gap
FROM rounded
