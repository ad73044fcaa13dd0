, d AS (SELECT * FROM positions WHERE is_dead AND stock_now > 0),
a AS (
  SELECT COUNT(*) AS skus, COALESCE(SUM(stock_now), 0) AS units,
         SUM(stock_now * sell_price) AS price, SUM(stock_now * cost_price) AS cost
  FROM d
)
SELECT CAST(x.discount_pct AS INTEGER) AS discount_pct, skus, units,
       COALESCE(CAST(price AS DOUBLE), 0) * (1 - x.discount_pct / 100.0) AS proceeds,
       CASE WHEN price <> 0 THEN 100.0 * (1 - CAST(cost AS DOUBLE) / CAST(price AS DOUBLE)) END AS break_even_pct
FROM a, (VALUES (30), (50)) x(discount_pct)
