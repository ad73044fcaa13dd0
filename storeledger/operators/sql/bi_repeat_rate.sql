, c AS (SELECT customer_id, COUNT(DISTINCT transaction_id) AS n FROM fact_sales GROUP BY customer_id)
SELECT COUNT(*) AS distinct_customers,
       COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND n > 1) AS repeat_customers,
       CASE WHEN COUNT(*) > 0 THEN 100.0 * COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND n > 1) / COUNT(*) END AS repeat_rate_pct,
       COALESCE(bool_or(customer_id IS NULL), false) AS has_guests
FROM c
