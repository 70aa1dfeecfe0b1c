-- The aligned pairs of every month, as if each in turn were the period.
WITH declared AS (
    SELECT *, date_trunc('month', entry_date)::DATE AS month_start FROM stage_declarations
), invoiced AS (
    SELECT i.*, month_start, master_hts
    FROM clean_invoices i
    JOIN (SELECT DISTINCT month_start, invoice_no FROM declared) USING (invoice_no)
    LEFT JOIN (SELECT DISTINCT country, product_no, master_hts FROM read_classification)
        USING (country, product_no)
), d AS (
    SELECT *, row_number() OVER (
        PARTITION BY month_start, country, invoice_no, product_no ORDER BY origin, quantity, row_id
    ) AS occurrence
    FROM declared
), g AS (
    SELECT *, row_number() OVER (
        PARTITION BY month_start, country, invoice_no, product_no
        ORDER BY origin, quantity, row_id, master_hts
    ) AS occurrence
    FROM invoiced
), joined AS (
    SELECT month_start, country, invoice_no, product_no, occurrence::INT AS occurrence,
        d.row_id AS declared_row_id, g.row_id AS invoice_row_id, entry_no, end_user, entry_date,
        g.invoice_no AS invoice_number_gts, d.invoice_no AS invoice_number_cusres,
        g.product_no AS product_number_gts, d.product_no AS product_number_cusres,
        g.origin AS country_origin_gts, d.origin AS country_origin_cusres,
        g.incoterm AS incoterms_gts, d.incoterm AS incoterms_cusres,
        g.currency AS currency_gts, d.currency AS currency_cusres,
        g.hts AS hts_gts, d.hts AS hts_cusres, master_hts,
        g.line_amount AS line_amount_gts, d.line_amount AS line_amount_cusres,
        g.invoice_total AS total_inv_amt_gts, d.invoice_total AS total_inv_amt_cusres,
        g.quantity AS line_qty_gts, d.quantity AS line_qty_cusres,
        g.unit_price AS unit_price_gts, d.unit_price AS unit_price_cusres, statistical_value,
        (duty_pct * 0.01)::DECIMAL(7, 6) AS duty_rate_cusres, duty AS duty_cusres,
        (vat_pct * 0.01)::DECIMAL(7, 6) AS vat_rate_cusres, vat AS vat_cusres, fee, fx, ship_ref
    FROM d FULL JOIN g USING (month_start, country, invoice_no, product_no, occurrence)
)
SELECT * FROM joined SEMI JOIN audited_countries USING (country)
WHERE invoice_no IS NOT NULL AND product_no IS NOT NULL
