SELECT month(entry_date)::INT AS month_no, count(*) AS line_count,
    (row_number() OVER (ORDER BY count(*) DESC, month_no))::INT AS frequency_rank
FROM dated_declarations
GROUP BY month_no
