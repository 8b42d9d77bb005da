WITH versions AS (
  SELECT transaction_id, transaction_timestamp, customer_id, product_id, store_id, quantity, unit_price, discount,
         tax, payment_method, salesperson, total_amount, 'BATCH' AS source_system, transaction_id AS source_record_id
  FROM sales_raw_enterprise
  UNION ALL
  SELECT transaction_id, event_timestamp, customer_id, product_id, store_id, quantity, unit_price, discount,
         tax, payment_method, salesperson, total_amount, 'STREAMING', event_id
  FROM sales_events_raw
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id
      ORDER BY transaction_timestamp DESC NULLS LAST, source_system DESC, source_record_id DESC NULLS LAST,
               customer_id DESC NULLS LAST, product_id DESC NULLS LAST, store_id DESC NULLS LAST,
               quantity DESC NULLS LAST, unit_price DESC NULLS LAST, discount DESC NULLS LAST,
               tax DESC NULLS LAST, payment_method DESC NULLS LAST, salesperson DESC NULLS LAST,
               total_amount DESC NULLS LAST) AS rn
  FROM versions
), unified AS (
  SELECT v.transaction_id, v.transaction_timestamp, CAST(v.transaction_timestamp AT TIME ZONE 'UTC' AS DATE) AS sales_date,
         v.customer_id, v.product_id, v.store_id, v.quantity, v.unit_price, v.total_amount, p.product_name, p.category, p.brand, st.region,
         v.quantity * v.unit_price - v.discount AS net_sales_before_tax,
         v.quantity * v.unit_price - v.discount - v.quantity * p.cost_price AS gross_profit
  FROM ranked v
  LEFT JOIN customers_raw c ON c.customer_id = v.customer_id
  LEFT JOIN products_raw p ON p.product_id = v.product_id
  LEFT JOIN stores_raw st ON st.store_id = v.store_id
  WHERE v.rn = 1 AND v.quantity > 0 AND v.unit_price > 0 AND v.transaction_id IS NOT NULL
), products AS (
  SELECT DISTINCT product_id, product_name, category, brand FROM unified WHERE product_id IS NOT NULL
), calendar AS (
  SELECT CAST(UNNEST(generate_series(MIN(sales_date), MAX(sales_date), INTERVAL 1 DAY)) AS DATE) AS sales_date
  FROM unified
), daily AS (
  SELECT sales_date, product_id, product_name, category, brand, SUM(quantity) AS units, SUM(total_amount) AS revenue
  FROM unified WHERE product_id IS NOT NULL GROUP BY sales_date, product_id, product_name, category, brand
)
SELECT c.sales_date, p.product_id, p.product_name, p.category, p.brand,
       CAST(COALESCE(d.units, 0) AS BIGINT) AS daily_units_sold,
       CAST(COALESCE(d.revenue, 0) AS DECIMAL(38,2)) AS daily_revenue
FROM products p CROSS JOIN calendar c
LEFT JOIN daily d ON d.sales_date = c.sales_date AND d.product_id = p.product_id
                 AND d.product_name IS NOT DISTINCT FROM p.product_name AND d.category IS NOT DISTINCT FROM p.category
                 AND d.brand IS NOT DISTINCT FROM p.brand
