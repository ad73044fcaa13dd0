SELECT SUM(net_revenue) AS revenue, SUM(gross_profit) AS profit,
       CASE WHEN SUM(net_revenue) <> 0 THEN 100.0 * CAST(SUM(gross_profit) AS DOUBLE) / CAST(SUM(net_revenue) AS DOUBLE) END AS margin_pct,
       SUM(quantity) AS units, COUNT(DISTINCT transaction_id) AS baskets,
       CASE WHEN COUNT(DISTINCT transaction_id) <> 0 THEN CAST(SUM(net_revenue) AS DOUBLE) / COUNT(DISTINCT transaction_id) END AS avg_order_value
FROM fact_sales
