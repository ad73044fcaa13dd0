, bins AS (SELECT * FROM (VALUES ('1', 1), ('2', 2), ('3', 3), ('4', 4), ('5+', 5)) t(bin, position)),
c AS (SELECT LEAST(baskets, 5) AS position, COUNT(*) AS members FROM members GROUP BY 1)
SELECT b.bin, CAST(b.position AS INTEGER) AS position, COALESCE(c.members, 0) AS members
FROM bins b LEFT JOIN c ON b.position = c.position
