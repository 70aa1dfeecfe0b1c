SELECT row_id, source_file, country, entry_no, entry_date, end_user, invoice_no, product_no,
    mapped_origin AS origin, ship_ref, airway_bill, incoterm, currency, hts, statistical_value,
    invoice_total, statistical_value_cu, quantity, fx, duty, vat, vat_pct, line_amount,
    logistics_charge, unit_price, vat_usd, fee, duty_pct, in_period
FROM dated_declarations d LEFT JOIN (SELECT DISTINCT * FROM origin_map) m ON d.origin = m.origin
