SELECT (SELECT MAX(date_key) FROM fact_inventory) AS last_date_key,
       (SELECT SUM(stock_on_hand) FROM fact_inventory WHERE date_key = (SELECT MAX(date_key) FROM fact_inventory)) AS stock,
       (SELECT COUNT(*) FROM fact_inventory WHERE date_key = (SELECT MAX(date_key) FROM fact_inventory)) AS rows
