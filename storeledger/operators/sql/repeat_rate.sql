, c AS (
  SELECT customer_id, COUNT(DISTINCT transaction_id) AS n FROM fact_sales
  WHERE customer_id IS NOT NULL GROUP BY customer_id
), a AS (SELECT COUNT(*) AS total_customers, COUNT(*) FILTER (WHERE n > 1) AS repeat_customers FROM c)
SELECT total_customers, repeat_customers,
       CASE WHEN total_customers > 0
            THEN CAST((2 * CAST(repeat_customers AS HUGEINT) * 1000 + total_customers) // (2 * total_customers) AS DOUBLE) / 10
       END AS repeat_rate_pct
FROM a
