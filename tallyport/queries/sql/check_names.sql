SELECT 'COMPARE_' || name AS criterion, check_no::INT AS check_no
FROM unnest([
    'PRODUCT_NUMBER', 'COUNTRY_ORIGIN', 'INCOTERMS', 'CURRENCY', 'HTS', 'LINE_AMOUNT', 'TOTAL_INV_AMT',
    'DUTY_RATE', 'DUTY', 'VAT_RATE', 'VAT', 'LINE_QTY', 'UNIT_PRICE', 'HTS_CLASS'
]) WITH ORDINALITY AS names(name, check_no)
