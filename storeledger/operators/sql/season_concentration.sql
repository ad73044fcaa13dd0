, m AS (
  SELECT date_key // 100 AS ym, SUM(net_revenue) AS revenue FROM fact_sales WHERE date_key IS NOT NULL GROUP BY 1
), r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, ym) AS rn FROM m)
SELECT COUNT(*) AS months,
       CAST(COALESCE(SUM(revenue) FILTER (WHERE rn <= 3), 0) AS DECIMAL(24,2)) AS top3_revenue,
       CASE WHEN SUM(revenue) <> 0 THEN 100.0 * CAST(COALESCE(SUM(revenue) FILTER (WHERE rn <= 3), 0) AS DOUBLE) / CAST(SUM(revenue) AS DOUBLE) END AS top3_share_pct,
       CASE WHEN AVG(CAST(revenue AS DOUBLE)) FILTER (WHERE rn > 3) <> 0
            THEN AVG(CAST(revenue AS DOUBLE)) FILTER (WHERE rn <= 3) / AVG(CAST(revenue AS DOUBLE)) FILTER (WHERE rn > 3) END AS top_vs_rest
FROM r
