-- Every day of every product in a store is a row with its stock.
, moved AS (SELECT *, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM fact_inventory),
days AS (
  SELECT store_id, product_id, unnest(generate_series(MIN(day), (SELECT MAX(day) FROM moved), INTERVAL 1 DAY)) AS day
  FROM moved GROUP BY store_id, product_id
),
daily AS (
  SELECT d.store_id, d.product_id, d.day,
         last_value(m.stock_on_hand IGNORE NULLS) OVER (PARTITION BY d.store_id, d.product_id ORDER BY d.day) AS stock, m.qty_out
  FROM days d LEFT JOIN moved m ON d.store_id = m.store_id AND d.product_id = m.product_id AND d.day = m.day
),
runs AS (
  SELECT *, stock <= 0 AS empty, row_number() OVER (PARTITION BY store_id, product_id ORDER BY day)
            - row_number() OVER (PARTITION BY store_id, product_id, stock <= 0 ORDER BY day) AS run
  FROM daily
),
outs AS (SELECT store_id, product_id, COUNT(*) AS days FROM runs WHERE empty GROUP BY store_id, product_id, run),
pair AS (
  SELECT store_id, product_id, COUNT(*) AS days, AVG(stock) AS mean_stock, COUNT(*) FILTER (empty) AS empty_days, SUM(qty_out) AS sold
  FROM runs GROUP BY ALL
),
stockouts AS (SELECT store_id, product_id, COUNT(*) AS stockouts, MAX(days) AS longest FROM outs GROUP BY ALL),
figures AS (
  SELECT p.*, COALESCE(o.stockouts, 0) AS stockouts, COALESCE(o.longest, 0) AS longest_days,
         CASE WHEN p.days > p.empty_days THEN CAST(p.empty_days AS DOUBLE) * p.sold / (p.days - p.empty_days) END AS lost_units
  FROM pair p LEFT JOIN stockouts o ON p.store_id = o.store_id AND p.product_id = o.product_id
)
SELECT f.store_id, f.product_id, f.days, f.mean_stock, f.stockouts, f.empty_days, f.longest_days, f.lost_units,
       f.lost_units * CAST(q.sell_price AS DOUBLE) AS lost_revenue
FROM figures f LEFT JOIN (SELECT DISTINCT product_id, sell_price FROM products) q ON f.product_id = q.product_id
