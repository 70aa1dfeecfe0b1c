-- The lists of values start with the invoice number, which is not a check.
WITH listed AS (
    SELECT *, list_value(*COLUMNS('^compare_')) AS verdicts,
        list_value(*COLUMNS('_gts$'), hts_gts) AS invoiced,
        list_value(*COLUMNS('_cusres$'), master_hts) AS other
    FROM (SELECT declared_row_id, COLUMNS(* EXCLUDE (declared_row_id))::VARCHAR FROM reconcile_all)
)
SELECT country, entry_no, invoice_number_cusres, product_number_cusres, declared_row_id, criterion,
    verdicts[check_no] AS verdict, invoiced[check_no + 1] AS value_gts, other[check_no + 1] AS value_other,
    if(verdict IN ('Different', 'Blanks in Cusres'), 'broker', 'seller') AS assigned_to
FROM listed JOIN check_names ON true
WHERE verdict != 'Equal'
