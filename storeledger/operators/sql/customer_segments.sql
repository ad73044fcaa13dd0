, s AS (
  SELECT CASE WHEN baskets >= 4 AND spend >= 1000000 THEN 'Champion'
              WHEN baskets >= 2 THEN 'Loyal'
              WHEN spend >= 1000000 THEN 'Big spender'
              ELSE 'Occasional' END AS segment, spend
  FROM members
), g AS (SELECT segment, COUNT(*) AS members, SUM(spend) AS revenue FROM s GROUP BY segment)
SELECT segment, members, revenue,
       CASE WHEN SUM(revenue) OVER () <> 0 THEN 100.0 * CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) END AS share_pct
FROM g
