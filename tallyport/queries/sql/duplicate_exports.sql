SELECT file_name, modified_at,
    first_value(file_name) OVER (PARTITION BY content ORDER BY modified_at, file_name) AS original_file
FROM declaration_workbooks
QUALIFY file_name != original_file
