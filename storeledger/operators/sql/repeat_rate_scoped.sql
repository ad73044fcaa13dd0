, c AS (SELECT customer_id, COUNT(DISTINCT transaction_id) AS n FROM scoped WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT COUNT(*) AS members, COUNT(*) FILTER (WHERE n > 1) AS repeaters,
       CASE WHEN COUNT(*) > 0 THEN 100.0 * COUNT(*) FILTER (WHERE n > 1) / COUNT(*) END AS repeat_rate_pct
FROM c
