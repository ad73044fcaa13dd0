SELECT CAST(COALESCE(SUM(net_revenue) FILTER (WHERE customer_id IS NULL), 0) AS DECIMAL(24,2)) AS guest_revenue,
       SUM(net_revenue) AS total_revenue,
       CASE WHEN SUM(net_revenue) <> 0
            THEN 100.0 * CAST(COALESCE(SUM(net_revenue) FILTER (WHERE customer_id IS NULL), 0) AS DOUBLE) / CAST(SUM(net_revenue) AS DOUBLE) END AS guest_share_pct
FROM fact_sales
