, g AS (
  SELECT channel, COUNT(DISTINCT transaction_id) AS baskets, SUM(net_revenue) AS revenue, SUM(gross_profit) AS profit
  FROM fact_sales GROUP BY channel
)
SELECT channel, baskets, revenue, profit,
       CASE WHEN revenue <> 0 THEN
         CAST(sign(profit) * sign(revenue) * ((2 * abs(CAST(profit * 100 AS HUGEINT)) * 1000 + abs(CAST(revenue * 100 AS HUGEINT))) // (2 * abs(CAST(revenue * 100 AS HUGEINT)))) AS DOUBLE) / 10
       END AS margin_pct,
       CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + baskets * 100) // (2 * baskets * 100)) AS DOUBLE) AS avg_order_value
FROM g
