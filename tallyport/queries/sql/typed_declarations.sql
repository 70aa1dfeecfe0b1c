-- Every filled line with its date and numbers parsed and its product cut.
WITH numeric_text AS (
    SELECT row_id,
        regexp_extract(
            COLUMNS('^(statistical_value|invoice_total|quantity|fx|duty|vat|vat_pct|line_amount|logistics_charge|unit_price|vat_usd|fee|duty_pct)$'),
            '^ *([+-]?\d+(\.\d+)?([eE][+-]?\d+)?) *$', 1) AS "\1"
    FROM declarations
), numbers AS (
    SELECT row_id,
        TRY_CAST(COLUMNS(* EXCLUDE (row_id, fx, vat_pct, duty_pct)) AS DECIMAL(16, 4)),
        TRY_CAST(fx AS DECIMAL(12, 6)) AS fx,
        TRY_CAST(vat_pct AS DECIMAL(7, 4)) AS vat_pct,
        TRY_CAST(duty_pct AS DECIMAL(7, 4)) AS duty_pct
    FROM numeric_text
)
SELECT n.*, source_file, vendor_code, country, entry_no, end_user, invoice_no, description, origin,
    ship_ref, airway_bill, incoterm, currency, hts, statistical_value_cu,
    product_no AS raw_product,
    regexp_replace(regexp_replace(product_no, '#[^#]*$', ''), ' [^ ]*$', '') AS product_no,
    CASE WHEN regexp_full_match(entry_date, '\d{1,2}\.\d{1,2}\.\d{4}')
        THEN try_strptime(entry_date, '%d.%m.%Y')::DATE END AS entry_date
FROM filled_declarations f JOIN numbers n USING (row_id)
