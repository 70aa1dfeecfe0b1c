SELECT country, entry_date, count(row_id) AS line_count, count(DISTINCT entry_no) AS entry_count,
    coalesce(sum(line_amount), 0)::DECIMAL(26, 4) AS line_amount
FROM (SELECT country, DATE '2021-08-01' - unnest(range(1, 31))::INT AS entry_date FROM audited_countries)
LEFT JOIN dated_declarations USING (country, entry_date)
GROUP BY ALL
