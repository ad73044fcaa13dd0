SELECT CAST(row_number() OVER (ORDER BY stock_value DESC, product_id) AS INTEGER) AS rank,
       product_id, product_name, category, stock_now, qty_sold, stock_value
FROM positions WHERE is_dead
