SELECT product_id, product_name, category, parent_category, brand, stock_now, qty_sold, per_month, stock_value,
       is_dead, cover
FROM positions
