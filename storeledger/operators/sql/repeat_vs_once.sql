, g AS (
  SELECT CASE WHEN baskets = 1 THEN 'Once' ELSE 'Repeat' END AS group_name, COUNT(*) AS members,
         AVG(CAST(spend AS DOUBLE)) AS mean_spend, AVG(CAST(profit AS DOUBLE)) AS mean_profit
  FROM members GROUP BY 1
), groups AS (SELECT * FROM (VALUES ('Once'), ('Repeat')) t(group_name)),
j AS (
  SELECT k.group_name, COALESCE(g.members, 0) AS members, g.mean_spend, g.mean_profit
  FROM groups k LEFT JOIN g ON k.group_name = g.group_name
)
SELECT group_name, members, mean_spend, mean_profit,
       (SELECT CASE WHEN o.mean_spend <> 0 THEN r.mean_spend / o.mean_spend END
        FROM j o, j r WHERE o.group_name = 'Once' AND r.group_name = 'Repeat') AS spend_ratio
FROM j
