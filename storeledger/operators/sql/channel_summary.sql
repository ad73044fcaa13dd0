, g AS (
  SELECT channel, SUM(net_revenue) AS revenue, SUM(gross_profit) AS profit, COUNT(DISTINCT transaction_id) AS baskets
  FROM scoped GROUP BY channel
), s AS (
  SELECT *, CASE WHEN SUM(revenue) OVER () <> 0 THEN 100.0 * CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) END AS share_pct
  FROM g
)
SELECT channel, upper(substr(channel, 1, 1)) || lower(substr(channel, 2)) AS channel_label, revenue, profit, baskets,
       share_pct,
       CASE WHEN baskets <> 0 THEN CAST(revenue AS DOUBLE) / baskets END AS avg_order_value,
       CASE WHEN revenue <> 0 THEN 100.0 * CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct,
       SUM(CASE WHEN channel IS DISTINCT FROM 'offline' THEN share_pct END) OVER () AS online_share_pct
FROM s
