SELECT row_number() OVER (ORDER BY supplier_id) AS supplier_key, supplier_id, supplier_name, city, lead_time_days
FROM (SELECT DISTINCT supplier_id, supplier_name, city, lead_time_days FROM suppliers)
