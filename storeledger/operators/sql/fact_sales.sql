SELECT detail_id, transaction_id, date_key, product_id, customer_id, store_id, channel, quantity,
       gross_revenue, discount, net_revenue, cost, gross_profit
FROM fact_sales
