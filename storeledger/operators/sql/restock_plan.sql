, f AS (
  SELECT p.product_id, p.product_name, p.category, p.brand, q.qty, COALESCE(s.stock_now, 0) AS stock_now
  FROM dim_product p JOIN sold q ON p.product_id = q.product_id
  LEFT JOIN stock s ON p.product_id = s.product_id
  WHERE q.qty > 24
), r AS (
  SELECT *, row_number() OVER (ORDER BY CAST(stock_now * 12 AS DOUBLE) / qty, product_id) AS rn FROM f
)
SELECT CAST(rn AS INTEGER) AS rank, product_id, product_name, category, brand,
       CAST((2 * CAST(qty AS HUGEINT) * 10 + 12) // 24 AS DOUBLE) / 10 AS avg_monthly,
       stock_now,
       CAST(sign(stock_now) * ((2 * abs(CAST(stock_now AS HUGEINT)) * 120 + qty) // (2 * qty)) AS DOUBLE) / 10 AS months_cover,
       CASE WHEN stock_now * 12 < qty THEN 'URGENT restock' WHEN stock_now * 12 < 2 * qty THEN 'Restock soon' ELSE 'Safe' END AS status
FROM r WHERE rn <= 20 ORDER BY rn
