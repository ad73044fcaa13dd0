, a AS (
  SELECT COUNT(*) AS members, COUNT(*) FILTER (WHERE baskets = 1) AS once,
         AVG(CAST(profit AS DOUBLE)) FILTER (WHERE baskets = 1) AS p1,
         AVG(CAST(profit AS DOUBLE)) FILTER (WHERE baskets > 1) AS p2
  FROM members
)
SELECT members, LEAST(CAST(floor(members * 5 / 100.0 + 0.5) AS BIGINT), once) AS converted,
       p2 - p1 AS profit_gap,
       LEAST(CAST(floor(members * 5 / 100.0 + 0.5) AS BIGINT), once) * (p2 - p1) AS profit_gain
FROM a
