-- Star schema views over the raw tables, for DuckDB. Each report query in
-- this folder is appended to this WITH list (bodies start with SELECT, or
-- with ", name AS (" to add their own views).
WITH RECURSIVE
st AS (SELECT DISTINCT * FROM sales_transactions),
sd AS (SELECT DISTINCT * FROM sales_details),
known_customers AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
hdr AS (
  SELECT st.transaction_id, st.store_id, st.channel, st.payment_method, st.total_amount, st.discount_amount,
         CASE WHEN k.customer_id IS NOT NULL THEN st.customer_id END AS customer_id,
         CAST(COALESCE(
           CASE WHEN regexp_full_match(st.transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(st.transaction_date, '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(st.transaction_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_strptime(st.transaction_date, '%d/%m/%Y') END) AS DATE) AS sale_date
  FROM st LEFT JOIN known_customers k ON st.customer_id = k.customer_id
),
line AS (
  SELECT detail_id, transaction_id, product_id, quantity,
         CAST(quantity * unit_price AS DECIMAL(14,2)) AS gross_revenue,
         CAST(quantity * unit_cost AS DECIMAL(14,2)) AS cost
  FROM sd
),
basket_gross AS (SELECT transaction_id, SUM(gross_revenue) AS bg FROM line GROUP BY transaction_id),
alloc AS (
  SELECT l.*, h.store_id, h.customer_id, h.channel, h.sale_date,
         CAST(h.discount_amount * 100 AS HUGEINT) * CAST(l.gross_revenue * 100 AS HUGEINT) AS num,
         CAST(b.bg * 100 AS HUGEINT) AS den
  FROM line l
  JOIN hdr h ON l.transaction_id = h.transaction_id
  JOIN basket_gross b ON l.transaction_id = b.transaction_id
),
alloc_cents AS (
  SELECT *,
         CASE WHEN den = 0 THEN CAST(0 AS HUGEINT)
              ELSE sign(num) * sign(den) * (
                   abs(num) // abs(den)
                   + CASE WHEN 2 * (abs(num) % abs(den)) > abs(den)
                            OR (2 * (abs(num) % abs(den)) = abs(den) AND (abs(num) // abs(den)) % 2 = 1)
                          THEN 1 ELSE 0 END)
         END AS disc_cents
  FROM alloc
),
fact_sales AS (
  SELECT detail_id, transaction_id,
         CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS INTEGER) AS date_key,
         product_id, customer_id, store_id, channel, quantity, gross_revenue,
         CAST(CAST(disc_cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2)) AS discount,
         CAST(gross_revenue - CAST(CAST(disc_cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2)) AS DECIMAL(14,2)) AS net_revenue,
         cost,
         CAST(gross_revenue - CAST(CAST(disc_cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2)) - cost AS DECIMAL(14,2)) AS gross_profit
  FROM alloc_cents
),
mv AS (
  SELECT product_id, store_id, quantity,
         CAST(COALESCE(
           CASE WHEN regexp_full_match(movement_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(movement_date, '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(movement_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_strptime(movement_date, '%d/%m/%Y') END) AS DATE) AS d
  FROM (SELECT DISTINCT * FROM inventory_movements)
),
daily_mv AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, product_id, store_id,
         SUM(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) AS qty_in,
         SUM(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END) AS qty_out
  FROM mv WHERE d IS NOT NULL GROUP BY ALL
),
fact_inventory AS (
  SELECT date_key, product_id, store_id, qty_in, qty_out,
         SUM(qty_in - qty_out) OVER (PARTITION BY product_id, store_id ORDER BY date_key
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stock_on_hand
  FROM daily_mv
),
dim_product AS (
  SELECT row_number() OVER (ORDER BY p.product_id) AS product_key,
         p.product_id, p.sku, p.product_name, c.category_name AS category, c.parent_category, p.brand, p.size,
         p.color, p.cost_price, p.sell_price,
         CAST(CASE WHEN p.sell_price > 0 THEN
              CAST(sign((p.sell_price - p.cost_price)) * (
                   (abs(CAST((p.sell_price - p.cost_price) * 100 AS HUGEINT)) * 10000) // CAST(p.sell_price * 100 AS HUGEINT)
                   + CASE WHEN 2 * ((abs(CAST((p.sell_price - p.cost_price) * 100 AS HUGEINT)) * 10000) % CAST(p.sell_price * 100 AS HUGEINT)) > CAST(p.sell_price * 100 AS HUGEINT)
                            OR (2 * ((abs(CAST((p.sell_price - p.cost_price) * 100 AS HUGEINT)) * 10000) % CAST(p.sell_price * 100 AS HUGEINT)) = CAST(p.sell_price * 100 AS HUGEINT)
                                AND ((abs(CAST((p.sell_price - p.cost_price) * 100 AS HUGEINT)) * 10000) // CAST(p.sell_price * 100 AS HUGEINT)) % 2 = 1)
                          THEN 1 ELSE 0 END) AS DECIMAL(18,0)) * 0.01
              ELSE 0 END AS DECIMAL(8,2)) AS margin_pct
  FROM (SELECT DISTINCT * FROM products) p
  LEFT JOIN (SELECT DISTINCT * FROM categories) c ON p.category_id = c.category_id
),
dim_customer AS (
  SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, full_name,
         COALESCE(gender, 'Unknown') AS gender,
         CASE WHEN birth_year IS NULL THEN 'Unknown'
              WHEN 2026 - birth_year < 20 THEN '<20'
              WHEN 2026 - birth_year < 30 THEN '20-29'
              WHEN 2026 - birth_year < 40 THEN '30-39'
              WHEN 2026 - birth_year < 50 THEN '40-49'
              ELSE '50+' END AS age_group,
         COALESCE(city, 'Unknown') AS city, member_tier,
         CAST(COALESCE(
           CASE WHEN regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(join_date, '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(join_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_strptime(join_date, '%d/%m/%Y') END) AS DATE) AS join_date
  FROM (SELECT DISTINCT * FROM customers)
),
store_list AS (SELECT DISTINCT store_id, store_name, city, province, store_type FROM stores),
scoped AS (
  SELECT f.* FROM fact_sales f
  WHERE f.date_key IS NOT NULL AND f.store_id IN (SELECT store_id FROM store_list)
),
member_sales AS (
  SELECT customer_id, COUNT(DISTINCT transaction_id) AS baskets, SUM(net_revenue) AS spend,
         SUM(gross_profit) AS profit
  FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
),
members AS (
  SELECT m.*, c.full_name, c.city, c.member_tier, c.age_group
  FROM member_sales m JOIN dim_customer c ON m.customer_id = c.customer_id
),
pair_last AS (
  SELECT product_id, store_id, arg_max(stock_on_hand, date_key) AS soh, MAX(date_key) AS last_dk
  FROM fact_inventory GROUP BY product_id, store_id
),
stock AS (
  SELECT product_id, COUNT(*) AS stores, SUM(soh) AS stock_now, MAX(last_dk) AS last_date_key
  FROM pair_last GROUP BY product_id
),
sold AS (
  SELECT product_id, SUM(quantity) AS qty, SUM(net_revenue) AS revenue, SUM(gross_profit) AS profit,
         SUM(cost) AS cost, COUNT(*) AS n_lines
  FROM fact_sales GROUP BY product_id
),
positions AS (
  SELECT p.product_id, p.product_name, p.category, p.parent_category, p.brand, p.cost_price, p.sell_price,
         COALESCE(s.stock_now, 0) AS stock_now,
         COALESCE(q.qty, 0) AS qty_sold,
         COALESCE(q.qty, 0) / 12.0 AS per_month,
         CAST(COALESCE(s.stock_now, 0) * p.cost_price AS DECIMAL(24,2)) AS stock_value,
         COALESCE(q.qty, 0) <= 5 AS is_dead,
         CASE WHEN COALESCE(q.qty, 0) <> 0 THEN COALESCE(s.stock_now, 0) * 12.0 / q.qty END AS cover
  FROM dim_product p
  LEFT JOIN sold q ON p.product_id = q.product_id
  LEFT JOIN stock s ON p.product_id = s.product_id
)
