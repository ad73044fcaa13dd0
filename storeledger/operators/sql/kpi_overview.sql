, a AS (
  SELECT SUM(net_revenue) AS revenue, SUM(gross_profit) AS profit, COUNT(DISTINCT transaction_id) AS baskets,
         SUM(CASE WHEN channel IS DISTINCT FROM 'offline' THEN net_revenue ELSE 0 END) AS online
  FROM scoped
)
SELECT revenue, profit, baskets,
       CASE WHEN revenue <> 0 THEN 100.0 * CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct,
       CASE WHEN baskets <> 0 THEN CAST(revenue AS DOUBLE) / baskets END AS avg_order_value,
       CASE WHEN revenue <> 0 THEN 100.0 * CAST(online AS DOUBLE) / CAST(revenue AS DOUBLE) END AS online_share_pct
FROM a
