WITH d AS (
    SELECT t.* REPLACE (raw.entry_no AS entry_no, regexp_replace(raw_product, ' [^ ]*$', '') AS product_no)
    FROM typed_declarations t JOIN declarations raw USING (row_id)
), g AS (
    SELECT * REPLACE (regexp_replace(product_no, '#[^#]*$', '') AS product_no)
    FROM invoices SEMI JOIN d USING (country, invoice_no)
    WHERE country IN ('AR', 'CO', 'MX', 'PE') AND invoice_date LIKE '%202107%'
)
SELECT g.row_id AS invoice_row_id, d.row_id AS declared_row_id, g.country, entry_no, invoice_date,
    g.invoice_no AS invoice_number_gts, d.invoice_no AS invoice_number_cusres,
    g.product_no AS product_number_gts, d.product_no AS product_number_cusres,
    g.origin AS country_origin_gts, d.origin AS country_origin_cusres,
    g.incoterm AS incoterms_gts, d.incoterm AS incoterms_cusres,
    g.currency AS currency_gts, d.currency AS currency_cusres, g.hts AS hts_gts, d.hts AS hts_cusres,
    g.line_amount AS line_amount_gts, d.line_amount AS line_amount_cusres,
    g.invoice_total AS total_inv_amt_gts, d.invoice_total AS total_inv_amt_cusres,
    TRY_CAST(regexp_extract(g.quantity, '^ *([+-]?\d+(\.\d+)?([eE][+-]?\d+)?) *$', 1) AS DECIMAL(16, 4))
        AS line_qty_gts,
    d.quantity AS line_qty_cusres, g.unit_price AS unit_price_gts, d.unit_price AS unit_price_cusres,
    statistical_value, (duty_pct * 0.01)::DECIMAL(7, 6) AS duty_rate_cusres, duty AS duty_cusres,
    (vat_pct * 0.01)::DECIMAL(7, 6) AS vat_rate_cusres, vat AS vat_cusres, fee, fx
FROM g LEFT JOIN d USING (country, invoice_no, product_no)
