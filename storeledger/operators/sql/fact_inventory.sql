SELECT date_key, product_id, store_id, qty_in, qty_out, stock_on_hand FROM fact_inventory
