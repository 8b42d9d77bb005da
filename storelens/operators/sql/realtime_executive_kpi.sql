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
  SELECT CAST(v.transaction_timestamp AT TIME ZONE 'UTC' AS DATE) AS sales_date, st.region, v.source_system,
         v.transaction_id, v.customer_id, v.store_id, v.product_id, v.quantity, v.discount, v.tax, v.total_amount,
         v.quantity * v.unit_price AS gross_sales, v.quantity * v.unit_price - v.discount AS net_sales_before_tax,
         v.quantity * v.unit_price - v.discount - v.quantity * p.cost_price AS gross_profit
  FROM ranked v
  LEFT JOIN customers_raw c ON c.customer_id = v.customer_id
  LEFT JOIN products_raw p ON p.product_id = v.product_id
  LEFT JOIN stores_raw st ON st.store_id = v.store_id
  WHERE v.rn = 1 AND v.quantity > 0 AND v.unit_price > 0 AND v.transaction_id IS NOT NULL
)
SELECT sales_date, region, source_system,
       COUNT(DISTINCT transaction_id) AS total_orders, COUNT(DISTINCT customer_id) AS unique_customers,
       COUNT(DISTINCT store_id) AS active_stores, COUNT(DISTINCT product_id) AS products_sold,
       CAST(SUM(quantity) AS BIGINT) AS units_sold, CAST(SUM(gross_sales) AS DECIMAL(38,2)) AS gross_sales,
       CAST(SUM(discount) AS DECIMAL(38,2)) AS total_discount, CAST(SUM(tax) AS DECIMAL(38,2)) AS total_tax,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(gross_profit) AS DECIMAL(38,2)) AS gross_profit,
       CAST(SUM(gross_profit) AS DOUBLE) / NULLIF(CAST(SUM(net_sales_before_tax) AS DOUBLE), 0) AS gross_margin,
       CAST(SUM(total_amount) AS DOUBLE) / NULLIF(CAST(COUNT(DISTINCT transaction_id) AS DOUBLE), 0)
           AS average_order_value
FROM unified
GROUP BY sales_date, region, source_system
