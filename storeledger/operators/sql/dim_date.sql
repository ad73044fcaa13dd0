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
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       day(full_date) AS day, month(full_date) AS month, strftime(full_date, '%B') AS month_name,
       quarter(full_date) AS quarter, year(full_date) AS year,
       isodow(full_date) - 1 AS day_of_week, strftime(full_date, '%A') AS day_name,
       isodow(full_date) >= 6 AS is_weekend, month(full_date) IN (3, 4, 11, 12) AS is_holiday_season
FROM days
