WITH esc AS (
  SELECT CAST(s.transaction_timestamp AT TIME ZONE 'UTC' AS DATE) AS sales_date, st.region, s.store_id,
         st.store_name, p.category, p.brand, s.transaction_id, s.customer_id, s.quantity, s.discount, s.tax,
         s.total_amount, s.quantity * s.unit_price AS gross_sales,
         s.quantity * s.unit_price - s.discount AS net_sales,
         s.quantity * s.unit_price - s.discount - s.quantity * p.cost_price AS gross_profit,
         r.transaction_id IS NOT NULL AS is_returned
  FROM sales_raw_enterprise s
  LEFT JOIN customers_raw c ON c.customer_id = s.customer_id
  LEFT JOIN products_raw p ON p.product_id = s.product_id
  LEFT JOIN stores_raw st ON st.store_id = s.store_id
  LEFT JOIN returns_raw r ON r.transaction_id = s.transaction_id
  WHERE s.quantity > 0 AND s.unit_price > 0
)
SELECT sales_date, region, store_id, store_name, category, brand,
       COUNT(DISTINCT transaction_id) AS total_orders, COUNT(DISTINCT customer_id) AS unique_customers,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold,
       CAST(SUM(gross_sales) AS DECIMAL(38,2)) AS gross_sales, CAST(SUM(discount) AS DECIMAL(38,2)) AS total_discount,
       CAST(SUM(tax) AS DECIMAL(38,2)) AS total_tax, CAST(SUM(net_sales) AS DECIMAL(38,2)) AS net_sales,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(gross_profit) AS DECIMAL(38,2)) AS gross_profit,
       CAST(SUM(gross_profit) AS DOUBLE) / NULLIF(CAST(SUM(net_sales) AS DOUBLE), 0) AS gross_margin,
       AVG(CAST(total_amount AS DOUBLE)) AS average_order_value,
       CAST(COUNT(*) FILTER (WHERE is_returned) AS BIGINT) AS return_count
FROM esc
GROUP BY sales_date, region, store_id, store_name, category, brand
