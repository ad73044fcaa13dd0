, po AS (SELECT DISTINCT * FROM purchase_orders),
receipts AS (
  SELECT p.store_id, d.product_id, d.quantity
  FROM (SELECT DISTINCT * FROM po_details) d JOIN po p ON d.po_id = p.po_id
  WHERE p.status = 'received'
), ledger AS (
  SELECT store_id, product_id, SUM(quantity) AS ledger_units FROM (SELECT DISTINCT * FROM inventory_movements) GROUP BY 1, 2
), docs AS (
  SELECT store_id, product_id, SUM(received) AS received_units, SUM(sold) AS sold_units FROM (
    SELECT store_id, product_id, quantity AS received, 0 AS sold FROM receipts
    UNION ALL
    SELECT store_id, product_id, 0, quantity FROM fact_sales
  ) GROUP BY 1, 2
)
SELECT COALESCE(l.store_id, d.store_id) AS store_id, COALESCE(l.product_id, d.product_id) AS product_id,
       COALESCE(l.ledger_units, 0) AS ledger_units, COALESCE(d.received_units, 0) AS received_units,
       COALESCE(d.sold_units, 0) AS sold_units,
       COALESCE(d.received_units, 0) - COALESCE(d.sold_units, 0) AS document_units,
       COALESCE(l.ledger_units, 0) - COALESCE(d.received_units, 0) + COALESCE(d.sold_units, 0) AS difference
FROM ledger l FULL OUTER JOIN docs d ON l.store_id = d.store_id AND l.product_id = d.product_id
