SELECT country,
    (SELECT week FROM reporting_period WHERE scope = 'ALL') AS week,
    (SELECT label FROM reporting_period WHERE scope = 'ALL') AS label,
    max(total_rows) AS total_rows,
    string_agg(
        format('<tr> <td>{}</td> <td>{}</td><td>{}</td><td>{}</td></tr>',
            criterion, equal, different, blanks_in_cusres),
        '' ORDER BY check_no) AS html_rows
FROM scorecard
GROUP BY country
