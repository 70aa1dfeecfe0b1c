SELECT country, invoice_no,
    sum(if(abs(invoice_total) % 0.2 = 0.05, trunc(invoice_total, 1), round(invoice_total, 1)))::DECIMAL(24, 1)
        AS total_inv_amt_cusres
FROM stage_declarations
WHERE in_period AND country = 'MX' AND invoice_no IS NOT NULL
GROUP BY ALL
