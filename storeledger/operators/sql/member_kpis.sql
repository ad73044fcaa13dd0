SELECT COUNT(*) AS members,
       CASE WHEN COUNT(*) > 0 THEN 100.0 * COUNT(*) FILTER (WHERE baskets > 1) / COUNT(*) END AS repeat_rate_pct,
       AVG(CAST(spend AS DOUBLE)) AS mean_spend, AVG(CAST(baskets AS DOUBLE)) AS mean_baskets
FROM members
