SELECT *, declared_lines = invoiced_lines AS balanced
FROM line_key_counts
WHERE declared_lines > 1 OR invoiced_lines > 1
