WITH g AS (
    SELECT country, invoice_no, min(invoice_day) AS invoice_day, min(least(first_a, first_b))::DATE AS receipt_day
    FROM dated_invoices LEFT JOIN feed_overlap USING (country, delivery_id)
    GROUP BY ALL
), legs AS (
    SELECT country, date_trunc('month', entry_day)::DATE AS month_start,
        unnest(['invoice_to_entry', 'entry_to_receipt']) AS leg,
        unnest([entry_day - invoice_day, receipt_day - entry_day])::INT AS days
    FROM g
    JOIN (SELECT country, invoice_no, min(entry_date) AS entry_day FROM dated_declarations GROUP BY ALL)
        USING (country, invoice_no)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY country, month_start, leg ORDER BY days) AS place,
        count(*) OVER (PARTITION BY country, month_start, leg) AS size
    FROM legs
    WHERE days IS NOT NULL
)
SELECT country, month_start, leg, count(*) AS invoice_count, avg(days) AS mean_days,
    min(days) FILTER (place >= 0.5 * size) AS median_days, min(days) FILTER (place >= 0.9 * size) AS p90_days
FROM ranked
GROUP BY ALL
