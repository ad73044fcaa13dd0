, inv AS (SELECT product_id, SUM(stock_on_hand) AS ss, COUNT(*) AS n FROM fact_inventory GROUP BY product_id),
j AS (
  SELECT p.product_id, p.product_name, p.category, q.cost, q.qty, i.ss, i.n,
         CAST(q.cost AS DOUBLE) * i.n / i.ss AS exact_ratio
  FROM dim_product p JOIN sold q ON p.product_id = q.product_id JOIN inv i ON p.product_id = i.product_id
  WHERE i.ss > 0
), r AS (SELECT *, row_number() OVER (ORDER BY exact_ratio DESC, product_id) AS rn FROM j)
SELECT CAST(rn AS INTEGER) AS rank, product_id, product_name, category,
       CAST(sign(cost) * ((2 * abs(CAST(cost * 100 AS HUGEINT)) + 100) // 200) AS DOUBLE) AS cogs,
       CAST((2 * CAST(ss AS HUGEINT) * 10 + n) // (2 * n) AS DOUBLE) / 10 AS avg_stock,
       CAST(sign(cost) * ((2 * abs(CAST(cost * 100 AS HUGEINT)) * n * 100 + ss * 100) // (2 * ss * 100)) AS DOUBLE) / 100 AS turnover_ratio,
       CAST(sign(qty) * ((2 * abs(CAST(qty AS HUGEINT)) * n * 100 + ss) // (2 * ss)) AS DOUBLE) / 100 AS unit_turnover
FROM r WHERE rn <= 20 ORDER BY rn
