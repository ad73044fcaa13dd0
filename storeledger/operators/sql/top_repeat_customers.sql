, g AS (
  SELECT c.full_name, c.city, c.member_tier, COUNT(DISTINCT f.transaction_id) AS baskets,
         SUM(f.net_revenue) AS total_spend
  FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
  GROUP BY c.full_name, c.city, c.member_tier
  HAVING COUNT(DISTINCT f.transaction_id) > 1
)
SELECT CAST(row_number() OVER (ORDER BY baskets DESC, total_spend DESC, full_name, city, member_tier) AS INTEGER) AS rank,
       full_name, city, member_tier, baskets, total_spend
FROM g ORDER BY rank LIMIT 20
