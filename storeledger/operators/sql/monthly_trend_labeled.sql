, m AS (
  SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST(date_key // 100 % 100 AS INTEGER) AS month,
         SUM(net_revenue) AS revenue, SUM(gross_profit) AS profit
  FROM scoped GROUP BY 1, 2
)
SELECT year, month, strftime(make_date(year, month, 1), '%b %y') AS label, revenue, profit FROM m
