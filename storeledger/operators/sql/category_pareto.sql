, g AS (
  SELECT p.category, SUM(f.net_revenue) AS revenue, SUM(f.gross_profit) AS profit
  FROM scoped f JOIN dim_product p ON f.product_id = p.product_id
  WHERE p.category IS NOT NULL GROUP BY p.category
), r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, category) AS rn FROM g),
c AS (
  SELECT *, 100.0 * CAST(SUM(revenue) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
            / CAST(SUM(revenue) OVER () AS DOUBLE) AS cum_share_pct
  FROM r
)
SELECT CAST(rn AS INTEGER) AS rank, category, revenue, profit, cum_share_pct,
       CAST(LEAST(COUNT(*) FILTER (WHERE cum_share_pct < 80) OVER () + 1, COUNT(*) OVER ()) AS INTEGER) AS n80
FROM c
