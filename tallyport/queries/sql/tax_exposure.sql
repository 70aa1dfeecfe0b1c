WITH gaps AS (
    SELECT country, entry_no, if(compare_duty = 'Different', duty_gts - duty_cusres, 0) AS duty,
        if(compare_vat = 'Different', vat_gts - vat_cusres, 0) AS vat
    FROM broker_report
    WHERE 'Different' IN (compare_duty, compare_vat)
)
SELECT country, entry_no, count(*) AS line_count,
    sum(greatest(duty, 0)) AS duty_underpaid, sum(greatest(-duty, 0)) AS duty_overpaid,
    sum(greatest(vat, 0)) AS vat_underpaid, sum(greatest(-vat, 0)) AS vat_overpaid
FROM gaps
GROUP BY ALL
