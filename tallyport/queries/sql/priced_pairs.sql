-- The period's pairs with their rates and expected taxes.
SELECT * FROM monthly_priced_pairs SEMI JOIN latest_month USING (month_start)
