-- Every unit sold and every unit delivered is a row with its number.
, lot AS (
  SELECT DISTINCT store_id, product_id, lot_id, quantity, unit_cost, CAST(COALESCE(
           CASE WHEN regexp_full_match(arrived_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(arrived_date, '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(arrived_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(arrived_date, '%d/%m/%Y') END) AS DATE) AS day
  FROM delivery_lots WHERE quantity > 0
),
delivered AS (
  SELECT store_id, product_id, unit_cost, row_number() OVER (PARTITION BY store_id, product_id ORDER BY day NULLS LAST, lot_id) AS n
  FROM (SELECT *, unnest(range(quantity)) FROM lot)
),
sold_units AS (
  SELECT store_id, product_id, date_key, row_number() OVER (PARTITION BY store_id, product_id ORDER BY date_key NULLS LAST, detail_id) AS n
  FROM (SELECT *, unnest(range(quantity)) FROM fact_sales WHERE quantity > 0)
),
matched AS (
  SELECT s.store_id, s.product_id, s.date_key // 100 AS month, COUNT(*) AS units, COUNT(*) - COUNT(d.n) AS unmatched_units,
         COALESCE(SUM(d.unit_cost), 0) AS lot_cost
  FROM sold_units s LEFT JOIN delivered d ON s.store_id = d.store_id AND s.product_id = d.product_id AND s.n = d.n
  GROUP BY ALL
),
booked AS (
  SELECT store_id, product_id, date_key // 100 AS month, SUM(cost) AS cost FROM fact_sales WHERE quantity > 0 GROUP BY ALL
)
SELECT m.store_id, m.product_id, CAST(strptime(CAST(m.month AS VARCHAR), '%Y%m') AS DATE) AS month, m.units, m.unmatched_units,
       m.lot_cost, b.cost AS booked_cost
FROM matched m JOIN booked b ON m.store_id = b.store_id AND m.product_id = b.product_id AND m.month IS NOT DISTINCT FROM b.month
