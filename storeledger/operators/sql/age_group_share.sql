, g AS (SELECT age_group, COUNT(*) AS members, SUM(spend) AS revenue FROM members GROUP BY age_group)
SELECT age_group, members, revenue,
       CASE WHEN SUM(revenue) OVER () <> 0 THEN 100.0 * CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) END AS share_pct
FROM g
