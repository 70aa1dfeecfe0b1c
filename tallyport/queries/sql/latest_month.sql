SELECT date_trunc('month', max(entry_date))::DATE AS month_start FROM dated_declarations
