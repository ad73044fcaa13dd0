SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank,
       'CUST-' || lpad(CAST(customer_id AS VARCHAR), 5, '0') AS member_code, city, member_tier, baskets, spend
FROM members ORDER BY spend DESC, customer_id LIMIT 10
