SELECT country,
    (SELECT period_start FROM reporting_period WHERE scope = 'ALL') AS period_start,
    (SELECT period_end FROM reporting_period WHERE scope = 'ALL') AS period_end,
    coalesce(COLUMNS('(.*_rows)$'), 0) AS "\1"
FROM audited_countries
LEFT JOIN (SELECT country, count(*) AS report_rows FROM reconcile_all GROUP BY ALL) USING (country)
LEFT JOIN (
    SELECT country, count(*) AS broker_rows, count(*) FILTER ('Different' IN verdicts) AS different_rows
    FROM monthly_broker_lines SEMI JOIN latest_month USING (month_start)
    GROUP BY ALL
) USING (country)
LEFT JOIN (
    SELECT country, count(*) AS shipment_rows, count(*) FILTER (status != 'EQUAL') AS missing_shipment_rows
    FROM shipment_completeness
    GROUP BY ALL
) USING (country)
