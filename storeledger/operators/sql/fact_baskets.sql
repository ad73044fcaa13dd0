SELECT f.transaction_id, f.date_key, f.store_id, f.customer_id, f.channel, h.payment_method,
       COUNT(*) AS lines, SUM(f.quantity) AS units, SUM(f.gross_revenue) AS gross_revenue, SUM(f.discount) AS discount,
       SUM(f.net_revenue) AS net_revenue, SUM(f.cost) AS cost, SUM(f.gross_profit) AS gross_profit
FROM fact_sales f JOIN hdr h ON f.transaction_id = h.transaction_id
GROUP BY ALL
