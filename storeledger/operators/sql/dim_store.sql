SELECT row_number() OVER (ORDER BY store_id) AS store_key, store_id, store_name, city, province, store_type
FROM store_list
