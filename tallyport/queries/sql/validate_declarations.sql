WITH cells AS (
    SELECT * FROM filled_declarations
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        country, entry_no, entry_date, end_user, invoice_no, product_no, origin, statistical_value,
        invoice_total, quantity, fx, duty, vat, vat_pct, line_amount, logistics_charge, unit_price,
        vat_usd, fee, duty_pct))
)
SELECT row_id, source_file, column_name,
    CASE
        WHEN column_name IN ('country', 'entry_no', 'end_user', 'invoice_no', 'product_no')
            THEN if(raw_value IS NULL, 'missing', NULL)
        WHEN column_name = 'entry_date' THEN CASE
            WHEN raw_value IS NULL THEN 'missing'
            WHEN row_id NOT IN (SELECT row_id FROM dated_declarations) THEN 'bad_date' END
        WHEN raw_value IS NULL THEN NULL
        WHEN column_name = 'origin' THEN if(
            raw_value IN (SELECT origin FROM origin_map WHERE mapped_origin IS NOT NULL), NULL, 'unmapped')
        WHEN NOT regexp_full_match(raw_value, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *') THEN 'bad_number'
        WHEN TRY_CAST(raw_value AS DOUBLE) = 0 THEN NULL
        WHEN CASE
            WHEN column_name = 'fx' THEN TRY_CAST(raw_value AS DECIMAL(12, 6)) IS NULL
            WHEN column_name IN ('vat_pct', 'duty_pct') THEN TRY_CAST(raw_value AS DECIMAL(7, 4)) IS NULL
            ELSE TRY_CAST(raw_value AS DECIMAL(16, 4)) IS NULL END THEN 'overflow'
    END AS problem,
    raw_value
FROM cells
WHERE problem IS NOT NULL
