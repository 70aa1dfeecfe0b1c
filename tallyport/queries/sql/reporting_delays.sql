WITH entries AS (
    SELECT d.country, d.vendor_code, date_trunc('month', d.entry_date)::DATE AS month_start, d.entry_no,
        min(d.entry_date) AS cleared, min(try_strptime(recorded_date, '%d.%m.%Y'))::DATE AS reported
    FROM dated_declarations d JOIN declarations USING (row_id)
    WHERE d.country IS NOT NULL AND d.entry_no IS NOT NULL
        AND regexp_full_match(recorded_date, '\d{1,2}\.\d{1,2}\.\d{4}')
        AND try_strptime(recorded_date, '%d.%m.%Y') IS NOT NULL
    GROUP BY ALL
)
SELECT country, vendor_code, month_start, count(*) AS entry_count,
    count(*) FILTER (date_trunc('month', reported) > month_start) AS after_month,
    avg(reported - cleared) AS mean_days, max(reported - cleared)::INT AS max_days
FROM entries
GROUP BY country, vendor_code, month_start
