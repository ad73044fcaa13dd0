SELECT CAST(strptime(CAST(MAX(date_key) AS VARCHAR), '%Y%m%d') AS DATE) AS as_of FROM fact_inventory
