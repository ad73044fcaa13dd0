, m AS (
  SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST(date_key // 100 % 100 AS INTEGER) AS month,
         SUM(net_revenue) AS revenue
  FROM scoped GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, year, month) AS rn FROM m)
SELECT CAST(rn AS INTEGER) AS rank, year, month, revenue,
       CASE month WHEN 3 THEN 'Ramadan' WHEN 4 THEN 'Eid' WHEN 11 THEN '11.11 sale' WHEN 12 THEN '12.12 sale' END AS event
FROM r WHERE rn <= 3
