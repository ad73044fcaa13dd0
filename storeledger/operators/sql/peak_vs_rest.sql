, m AS (
  SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST(date_key // 100 % 100 AS INTEGER) AS month,
         SUM(net_revenue) AS revenue
  FROM scoped GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, year, month) AS rn FROM m),
b AS (SELECT year AS best_year, month AS best_month, revenue AS best_revenue FROM r WHERE rn = 1),
rest AS (SELECT AVG(CAST(revenue AS DOUBLE)) AS rest_mean FROM r WHERE rn > 1)
SELECT best_year, best_month, best_revenue,
       CASE WHEN rest_mean <> 0 THEN rest_mean END AS rest_mean,
       CASE WHEN rest_mean <> 0 THEN CAST(best_revenue AS DOUBLE) / rest_mean END AS ratio
FROM b, rest
