, g AS (
  SELECT parent_category,
         CAST(COALESCE(SUM(stock_value) FILTER (WHERE NOT is_dead), 0) AS DECIMAL(24,2)) AS active_value,
         CAST(COALESCE(SUM(stock_value) FILTER (WHERE is_dead), 0) AS DECIMAL(24,2)) AS dead_value
  FROM positions WHERE parent_category IS NOT NULL GROUP BY parent_category
)
SELECT parent_category, active_value, dead_value, active_value + dead_value AS total_value,
       row_number() OVER (ORDER BY dead_value DESC, parent_category) = 1 AS is_worst
FROM g
