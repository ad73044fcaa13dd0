, t AS (
  SELECT CAST(COALESCE(SUM(q.cost), 0) AS DOUBLE) * 5 / 100.0 AS cost_cut_gain
  FROM sold q JOIN dim_product p ON q.product_id = p.product_id
  WHERE p.margin_pct < 25 AND q.product_id IN (SELECT product_id FROM scoped)
), g AS (
  SELECT s.store_name, SUM(f.net_revenue) AS revenue
  FROM scoped f JOIN store_list s ON f.store_id = s.store_id
  WHERE s.store_type = 'regular'
  GROUP BY s.store_name, s.city, s.store_type
), r AS (SELECT *, row_number() OVER (ORDER BY revenue, store_name) AS rn FROM g),
m AS (SELECT CAST(SUM(gross_profit) AS DOUBLE) / CAST(SUM(net_revenue) AS DOUBLE) AS overall_margin,
             SUM(gross_profit) AS gross_profit FROM fact_sales),
su AS (SELECT CAST(b.revenue - a.revenue AS DOUBLE) * (SELECT overall_margin FROM m) AS store_gain
       FROM r a JOIN r b ON a.rn = 1 AND b.rn = 2),
ru AS (
  SELECT LEAST(CAST(floor(COUNT(*) * 5 / 100.0 + 0.5) AS BIGINT), COUNT(*) FILTER (WHERE baskets = 1))
         * (AVG(CAST(profit AS DOUBLE)) FILTER (WHERE baskets > 1) - AVG(CAST(profit AS DOUBLE)) FILTER (WHERE baskets = 1)) AS repeat_gain
  FROM members
), v AS (
  SELECT COALESCE((SELECT cost_cut_gain FROM t), 0) AS cost_cut_gain,
         COALESCE((SELECT store_gain FROM su), 0) AS store_gain,
         COALESCE((SELECT repeat_gain FROM ru), 0) AS repeat_gain,
         (SELECT gross_profit FROM m) AS gross_profit
)
SELECT cost_cut_gain, store_gain, repeat_gain, cost_cut_gain + store_gain + repeat_gain AS yearly_gain, gross_profit,
       CASE WHEN gross_profit <> 0 THEN 100.0 * (cost_cut_gain + store_gain + repeat_gain) / CAST(gross_profit AS DOUBLE) END AS share_pct
FROM v
