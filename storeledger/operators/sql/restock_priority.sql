, r AS (
  SELECT *, row_number() OVER (ORDER BY CAST(stock_now * 12 AS DOUBLE) / qty_sold, product_id) AS rn
  FROM positions WHERE qty_sold > 24
)
SELECT CAST(rn AS INTEGER) AS rank, product_id,
       CASE WHEN stock_now * 12 < qty_sold THEN 'Urgent' WHEN stock_now * 12 < 2 * qty_sold THEN 'Soon' ELSE 'Safe' END AS status,
       product_name, category,
       round_even(CAST(qty_sold AS DECIMAL(38,6)) / 12, 1) AS per_month,
       stock_now,
       round_even(CAST(stock_now * 12 AS DECIMAL(38,6)) / qty_sold, 1) AS cover
FROM r WHERE rn <= 15
