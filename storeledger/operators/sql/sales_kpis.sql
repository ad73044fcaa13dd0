, a AS (
  SELECT SUM(net_revenue) AS revenue, COALESCE(SUM(quantity), 0) AS units, COUNT(DISTINCT transaction_id) AS baskets,
         SUM(discount) AS discount, SUM(gross_revenue) AS gross
  FROM scoped
)
SELECT revenue, units, baskets,
       CASE WHEN baskets <> 0 THEN CAST(units AS DOUBLE) / baskets END AS units_per_basket,
       CASE WHEN baskets <> 0 THEN CAST(revenue AS DOUBLE) / baskets END AS avg_order_value,
       discount,
       CASE WHEN gross <> 0 THEN 100.0 * CAST(discount AS DOUBLE) / CAST(gross AS DOUBLE) END AS discount_pct
FROM a
