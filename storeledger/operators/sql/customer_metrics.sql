SELECT customer_id, city, member_tier, age_group, baskets, spend, profit FROM members
