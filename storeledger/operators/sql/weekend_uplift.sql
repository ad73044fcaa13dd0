, d AS (
  SELECT CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS dt, SUM(net_revenue) AS revenue
  FROM scoped GROUP BY date_key
), w AS (
  SELECT isodow(dt) - 1 AS dow, CAST(SUM(revenue) AS DOUBLE) / COUNT(*) AS avg_revenue FROM d GROUP BY 1
), a AS (
  SELECT AVG(avg_revenue) FILTER (WHERE dow >= 5) AS weekend_avg, AVG(avg_revenue) FILTER (WHERE dow < 5) AS weekday_avg FROM w
)
SELECT weekend_avg, weekday_avg,
       CASE WHEN weekday_avg <> 0 THEN (weekend_avg / weekday_avg - 1) * 100 END AS uplift_pct
FROM a
