SELECT country, entry_no, count(DISTINCT [end_user]) AS end_user_count FROM align_lines GROUP BY ALL
