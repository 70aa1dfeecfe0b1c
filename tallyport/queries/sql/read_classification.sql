-- DuckDB cannot decode entities, so this knows only those that the exports are seen to use.
WITH pages AS (
    SELECT export_id, country, exported_at,
        regexp_extract_all(regexp_extract(html, '(?is)<table\b.*?</table>'), '(?is)<tr\b.*?</tr>') AS trs
    FROM classification_pages
), table_rows AS (
    SELECT * EXCLUDE (trs), unnest(trs) AS tr, unnest(range(len(trs)))::INT AS row_no FROM pages
), texts AS (
    SELECT *, [
        nullif(regexp_replace(
            regexp_replace(cell, '<[^>]*>', '', 'g')
                .replace('&nbsp;', chr(160)).replace('&#35;', '#').replace('&lt;', '<')
                .replace('&gt;', '>').replace('&quot;', '"').replace('&amp;', '&'),
            '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')
        FOR cell IN regexp_extract_all(tr, '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>', 1)] AS cells
    FROM table_rows
    WHERE row_no > 0
)
SELECT export_id, row_no, country, exported_at,
    regexp_replace(regexp_replace(cells[1], '#[^#]*$', ''), ' [^ ]*$', '') AS product_no,
    cells[7] AS master_hts
FROM texts
WHERE cells[1] IS NOT NULL
