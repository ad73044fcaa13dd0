SELECT product_id, stores, stock_now, last_date_key FROM stock
