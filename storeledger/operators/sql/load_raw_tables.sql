SELECT 'categories' AS table_name, (SELECT COUNT(*) FROM categories) AS rows_read,
       (SELECT COUNT(*) FROM categories) - COUNT(*) AS dup_removed,
       0 AS dates_repaired,
       0 AS dates_invalid,
       0 AS nulls_filled,
       COUNT(*) AS rows_written
FROM (SELECT DISTINCT * FROM categories)
UNION ALL
SELECT 'suppliers' AS table_name, (SELECT COUNT(*) FROM suppliers) AS rows_read,
       (SELECT COUNT(*) FROM suppliers) - COUNT(*) AS dup_removed,
       0 AS dates_repaired,
       0 AS dates_invalid,
       0 AS nulls_filled,
       COUNT(*) AS rows_written
FROM (SELECT DISTINCT * FROM suppliers)
UNION ALL
SELECT 'stores' AS table_name, (SELECT COUNT(*) FROM stores) AS rows_read,
       (SELECT COUNT(*) FROM stores) - COUNT(*) AS dup_removed,
       COUNT(*) FILTER (WHERE open_date IS NOT NULL AND NOT (regexp_full_match(open_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(open_date, '%Y-%m-%d') IS NOT NULL) AND (regexp_full_match(open_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(open_date, '%d/%m/%Y') IS NOT NULL)) AS dates_repaired,
       COUNT(*) FILTER (WHERE open_date IS NOT NULL AND NOT (regexp_full_match(open_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(open_date, '%Y-%m-%d') IS NOT NULL) AND NOT (regexp_full_match(open_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(open_date, '%d/%m/%Y') IS NOT NULL)) AS dates_invalid,
       0 AS nulls_filled,
       COUNT(*) AS rows_written
FROM (SELECT DISTINCT * FROM stores)
UNION ALL
SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM customers) AS rows_read,
       (SELECT COUNT(*) FROM customers) - COUNT(*) AS dup_removed,
       COUNT(*) FILTER (WHERE join_date IS NOT NULL AND NOT (regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(join_date, '%Y-%m-%d') IS NOT NULL) AND (regexp_full_match(join_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(join_date, '%d/%m/%Y') IS NOT NULL)) AS dates_repaired,
       COUNT(*) FILTER (WHERE join_date IS NOT NULL AND NOT (regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(join_date, '%Y-%m-%d') IS NOT NULL) AND NOT (regexp_full_match(join_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(join_date, '%d/%m/%Y') IS NOT NULL)) AS dates_invalid,
       COUNT(*) FILTER (WHERE gender IS NULL) + COUNT(*) FILTER (WHERE city IS NULL) AS nulls_filled,
       COUNT(*) AS rows_written
FROM (SELECT DISTINCT * FROM customers)
UNION ALL
SELECT 'products' AS table_name, (SELECT COUNT(*) FROM products) AS rows_read,
       (SELECT COUNT(*) FROM products) - COUNT(*) AS dup_removed,
       0 AS dates_repaired,
       0 AS dates_invalid,
       0 AS nulls_filled,
       COUNT(*) AS rows_written
FROM (SELECT DISTINCT * FROM products)
UNION ALL
SELECT 'sales_transactions' AS table_name, (SELECT COUNT(*) FROM sales_transactions) AS rows_read,
       (SELECT COUNT(*) FROM sales_transactions) - COUNT(*) AS dup_removed,
       COUNT(*) FILTER (WHERE transaction_date IS NOT NULL AND NOT (regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(transaction_date, '%Y-%m-%d') IS NOT NULL) AND (regexp_full_match(transaction_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(transaction_date, '%d/%m/%Y') IS NOT NULL)) AS dates_repaired,
       COUNT(*) FILTER (WHERE transaction_date IS NOT NULL AND NOT (regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(transaction_date, '%Y-%m-%d') IS NOT NULL) AND NOT (regexp_full_match(transaction_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(transaction_date, '%d/%m/%Y') IS NOT NULL)) AS dates_invalid,
       0 AS nulls_filled,
       COUNT(*) AS rows_written
FROM (SELECT DISTINCT * FROM sales_transactions)
UNION ALL
SELECT 'sales_details' AS table_name, (SELECT COUNT(*) FROM sales_details) AS rows_read,
       (SELECT COUNT(*) FROM sales_details) - COUNT(*) AS dup_removed,
       0 AS dates_repaired,
       0 AS dates_invalid,
       0 AS nulls_filled,
       COUNT(*) AS rows_written
FROM (SELECT DISTINCT * FROM sales_details)
UNION ALL
SELECT 'purchase_orders' AS table_name, (SELECT COUNT(*) FROM purchase_orders) AS rows_read,
       (SELECT COUNT(*) FROM purchase_orders) - COUNT(*) AS dup_removed,
       COUNT(*) FILTER (WHERE order_date IS NOT NULL AND NOT (regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL) AND (regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(order_date, '%d/%m/%Y') IS NOT NULL)) + COUNT(*) FILTER (WHERE received_date IS NOT NULL AND NOT (regexp_full_match(received_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(received_date, '%Y-%m-%d') IS NOT NULL) AND (regexp_full_match(received_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(received_date, '%d/%m/%Y') IS NOT NULL)) AS dates_repaired,
       COUNT(*) FILTER (WHERE order_date IS NOT NULL AND NOT (regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL) AND NOT (regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(order_date, '%d/%m/%Y') IS NOT NULL)) + COUNT(*) FILTER (WHERE received_date IS NOT NULL AND NOT (regexp_full_match(received_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(received_date, '%Y-%m-%d') IS NOT NULL) AND NOT (regexp_full_match(received_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(received_date, '%d/%m/%Y') IS NOT NULL)) AS dates_invalid,
       0 AS nulls_filled,
       COUNT(*) AS rows_written
FROM (SELECT DISTINCT * FROM purchase_orders)
UNION ALL
SELECT 'po_details' AS table_name, (SELECT COUNT(*) FROM po_details) AS rows_read,
       (SELECT COUNT(*) FROM po_details) - COUNT(*) AS dup_removed,
       0 AS dates_repaired,
       0 AS dates_invalid,
       0 AS nulls_filled,
       COUNT(*) AS rows_written
FROM (SELECT DISTINCT * FROM po_details)
UNION ALL
SELECT 'inventory_movements' AS table_name, (SELECT COUNT(*) FROM inventory_movements) AS rows_read,
       (SELECT COUNT(*) FROM inventory_movements) - COUNT(*) AS dup_removed,
       COUNT(*) FILTER (WHERE movement_date IS NOT NULL AND NOT (regexp_full_match(movement_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(movement_date, '%Y-%m-%d') IS NOT NULL) AND (regexp_full_match(movement_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(movement_date, '%d/%m/%Y') IS NOT NULL)) AS dates_repaired,
       COUNT(*) FILTER (WHERE movement_date IS NOT NULL AND NOT (regexp_full_match(movement_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(movement_date, '%Y-%m-%d') IS NOT NULL) AND NOT (regexp_full_match(movement_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(movement_date, '%d/%m/%Y') IS NOT NULL)) AS dates_invalid,
       0 AS nulls_filled,
       COUNT(*) AS rows_written
FROM (SELECT DISTINCT * FROM inventory_movements)
UNION ALL
SELECT 'marketing_campaigns' AS table_name, (SELECT COUNT(*) FROM marketing_campaigns) AS rows_read,
       (SELECT COUNT(*) FROM marketing_campaigns) - COUNT(*) AS dup_removed,
       COUNT(*) FILTER (WHERE start_date IS NOT NULL AND NOT (regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL) AND (regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(start_date, '%d/%m/%Y') IS NOT NULL)) + COUNT(*) FILTER (WHERE end_date IS NOT NULL AND NOT (regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(end_date, '%Y-%m-%d') IS NOT NULL) AND (regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(end_date, '%d/%m/%Y') IS NOT NULL)) AS dates_repaired,
       COUNT(*) FILTER (WHERE start_date IS NOT NULL AND NOT (regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL) AND NOT (regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(start_date, '%d/%m/%Y') IS NOT NULL)) + COUNT(*) FILTER (WHERE end_date IS NOT NULL AND NOT (regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(end_date, '%Y-%m-%d') IS NOT NULL) AND NOT (regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(end_date, '%d/%m/%Y') IS NOT NULL)) AS dates_invalid,
       0 AS nulls_filled,
       COUNT(*) AS rows_written
FROM (SELECT DISTINCT * FROM marketing_campaigns)
