, tiers AS (SELECT * FROM (VALUES ('Bronze', 1), ('Silver', 2), ('Gold', 3)) t(member_tier, position)),
g AS (
  SELECT member_tier, COUNT(*) AS members, SUM(spend) AS revenue, AVG(CAST(spend AS DOUBLE)) AS mean_spend,
         AVG(CAST(baskets AS DOUBLE)) AS mean_baskets, 100.0 * COUNT(*) FILTER (WHERE baskets > 1) / COUNT(*) AS repeat_pct
  FROM members GROUP BY member_tier
)
SELECT t.member_tier, CAST(t.position AS INTEGER) AS position, COALESCE(g.members, 0) AS members, g.revenue,
       g.mean_spend, g.mean_baskets, g.repeat_pct
FROM tiers t LEFT JOIN g ON t.member_tier = g.member_tier
