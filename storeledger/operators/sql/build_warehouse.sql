, dated AS (
  SELECT sale_date AS d FROM hdr
  UNION ALL SELECT d FROM mv
), bounds AS (
  SELECT LEAST(DATE '2024-04-01' - INTERVAL 30 DAY, COALESCE(MIN(d), DATE '2024-04-01' - INTERVAL 30 DAY)) AS lo,
         GREATEST(DATE '2025-03-31' + INTERVAL 15 DAY, COALESCE(MAX(d), DATE '2025-03-31' + INTERVAL 15 DAY)) AS hi
  FROM dated
), days AS (
  SELECT CAST(g.generate_series AS DATE) AS full_date FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) g
)
SELECT 'dim_date' AS table_name, (SELECT COUNT(*) FROM days) AS rows
UNION ALL
SELECT 'dim_product' AS table_name, (SELECT COUNT(*) FROM dim_product) AS rows
UNION ALL
SELECT 'dim_customer' AS table_name, (SELECT COUNT(*) FROM dim_customer) AS rows
UNION ALL
SELECT 'dim_store' AS table_name, (SELECT COUNT(*) FROM store_list) AS rows
UNION ALL
SELECT 'dim_supplier' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT supplier_id, supplier_name, city, lead_time_days FROM suppliers)) AS rows
UNION ALL
SELECT 'fact_sales' AS table_name, (SELECT COUNT(*) FROM fact_sales) AS rows
UNION ALL
SELECT 'fact_inventory' AS table_name, (SELECT COUNT(*) FROM fact_inventory) AS rows
