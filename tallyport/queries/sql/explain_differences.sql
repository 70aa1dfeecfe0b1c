WITH d AS (
    SELECT DISTINCT country, invoice_no, product_no, declared_row_id,
        line_amount_cusres AS amount, unit_price_cusres AS price, line_qty_cusres AS quantity
    FROM align_lines WHERE declared_row_id IS NOT NULL
), g AS (
    SELECT DISTINCT country, invoice_no, product_no, invoice_row_id,
        line_amount_gts AS amount, unit_price_gts AS price, line_qty_gts AS quantity
    FROM align_lines WHERE invoice_row_id IS NOT NULL
), d_totals AS (
    SELECT country, invoice_no, product_no, count(*) AS n, sum(amount) AS amount,
        sum(quantity) AS quantity, bool_and(amount IS NOT NULL AND quantity IS NOT NULL) AS whole
    FROM d GROUP BY country, invoice_no, product_no
), g_totals AS (
    SELECT country, invoice_no, product_no, count(*) AS n, sum(amount) AS amount,
        sum(quantity) AS quantity, bool_and(amount IS NOT NULL AND quantity IS NOT NULL) AS whole
    FROM g GROUP BY country, invoice_no, product_no
), regrouped AS (
    SELECT declared_row_id FROM d
    JOIN d_totals a USING (country, invoice_no, product_no)
    JOIN g_totals b USING (country, invoice_no, product_no)
    WHERE a.n != b.n AND a.whole AND b.whole
        AND abs(a.amount - b.amount) < 10 AND abs(a.quantity - b.quantity) < 1
), mispaired AS (
    SELECT declared_row_id FROM d JOIN g USING (country, invoice_no, product_no, amount, price)
    EXCEPT
    SELECT declared_row_id FROM align_lines
    WHERE line_amount_gts = line_amount_cusres AND unit_price_gts = unit_price_cusres
), graded AS (
    SELECT DISTINCT declared_row_id, country, entry_no, substr(name, 9) AS field, verdict
    FROM (UNPIVOT (FROM reconcile_all) ON COLUMNS('^compare_') INTO NAME name VALUE verdict)
), judged AS (
    SELECT *,
        bool_or(verdict = 'Equal') OVER (PARTITION BY declared_row_id, field) AS once_equal,
        list(field) OVER (PARTITION BY declared_row_id, verdict) AS graded_alike
    FROM graded
)
SELECT declared_row_id, 'COMPARE_' || upper(field) AS criterion, country, entry_no,
    CASE
        WHEN once_equal THEN 'lookup_conflict'
        WHEN field IN ('line_amount', 'line_qty', 'duty', 'vat')
            AND declared_row_id IN (FROM regrouped) THEN 'regrouped'
        WHEN field IN ('line_amount', 'line_qty', 'duty', 'vat', 'unit_price')
            AND declared_row_id IN (FROM mispaired) THEN 'mispaired'
        WHEN field IN ('duty', 'vat') AND list_has_any(graded_alike, ['line_amount', 'duty_rate'])
            OR field = 'vat' AND list_contains(graded_alike, 'vat_rate') THEN 'follows_input'
        ELSE 'unexplained'
    END AS cause
FROM judged
WHERE verdict = 'Different'
