, g AS (
  SELECT 'tier' AS dimension, member_tier AS value, COUNT(*) AS members, SUM(spend) AS revenue FROM members GROUP BY member_tier
  UNION ALL
  SELECT 'age_group', age_group, COUNT(*), SUM(spend) FROM members GROUP BY age_group
)
SELECT dimension, value, members, revenue, CAST(revenue AS DOUBLE) / members AS spend_per_member,
       100.0 * CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY dimension) AS DOUBLE) AS share_pct
FROM g
