SELECT (SELECT list_sort(list(DISTINCT store_name)) FROM stores) AS store_names,
       (SELECT list_sort(list(DISTINCT channel)) FROM fact_sales) AS channels,
       (SELECT CAST(strptime(CAST(MIN(date_key) AS VARCHAR), '%Y%m%d') AS DATE) FROM fact_sales) AS first_date,
       (SELECT CAST(strptime(CAST(MAX(date_key) AS VARCHAR), '%Y%m%d') AS DATE) FROM fact_sales) AS last_date
