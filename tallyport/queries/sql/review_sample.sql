SELECT country,
    (row_number() OVER (PARTITION BY country ORDER BY sha256('review|' || country || '|' || entry_no)))::INT
        AS draw_no,
    entry_no, count(*) AS line_count, count(*) OVER (PARTITION BY country) AS population,
    population / least(population, 50) AS weight
FROM dated_declarations SEMI JOIN audited_countries USING (country)
WHERE in_period AND entry_no IS NOT NULL
GROUP BY country, entry_no
QUALIFY draw_no <= 50
