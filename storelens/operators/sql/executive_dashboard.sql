WITH esc AS (
  SELECT CAST(s.transaction_timestamp AT TIME ZONE 'UTC' AS DATE) AS sales_date, st.region, s.store_id, p.category,
         p.brand, s.transaction_id, s.customer_id, s.total_amount,
         s.quantity * s.unit_price - s.discount AS net_sales,
         s.quantity * s.unit_price - s.discount - s.quantity * p.cost_price AS gross_profit,
         r.transaction_id IS NOT NULL AS is_returned
  FROM sales_raw_enterprise s
  LEFT JOIN customers_raw c ON c.customer_id = s.customer_id
  LEFT JOIN products_raw p ON p.product_id = s.product_id
  LEFT JOIN stores_raw st ON st.store_id = s.store_id
  LEFT JOIN returns_raw r ON r.transaction_id = s.transaction_id
  WHERE s.quantity > 0 AND s.unit_price > 0
), g AS (
  SELECT k_date, k_region, k_store, k_category, k_brand,
         GROUPING(k_date) AS g_date, GROUPING(k_region) AS g_region, GROUPING(k_store) AS g_store,
         GROUPING(k_category) AS g_category, GROUPING(k_brand) AS g_brand,
         CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_revenue, CAST(SUM(net_sales) AS DECIMAL(38,2)) AS net_sales,
         CAST(SUM(gross_profit) AS DECIMAL(38,2)) AS gross_profit,
         COUNT(DISTINCT transaction_id) AS total_orders, COUNT(DISTINCT customer_id) AS unique_customers,
         CAST(COUNT(*) FILTER (WHERE is_returned) AS BIGINT) AS return_count
  FROM (SELECT *, CAST(sales_date AS VARCHAR) AS k_date, region AS k_region, store_id AS k_store,
               category AS k_category, brand AS k_brand FROM esc)
  GROUP BY GROUPING SETS ((), (k_date), (k_region), (k_store), (k_category), (k_brand))
)
SELECT CASE WHEN g_date = 0 THEN 'sales_date' WHEN g_region = 0 THEN 'region' WHEN g_store = 0 THEN 'store_id'
            WHEN g_category = 0 THEN 'category' WHEN g_brand = 0 THEN 'brand' ELSE 'ALL' END AS dimension,
       CASE WHEN g_date = 0 THEN k_date WHEN g_region = 0 THEN k_region WHEN g_store = 0 THEN k_store
            WHEN g_category = 0 THEN k_category WHEN g_brand = 0 THEN k_brand END AS dim_value,
       total_revenue, net_sales, gross_profit,
       CAST(gross_profit AS DOUBLE) / NULLIF(CAST(net_sales AS DOUBLE), 0) AS gross_margin, total_orders,
       unique_customers, CAST(total_revenue AS DOUBLE) / NULLIF(CAST(total_orders AS DOUBLE), 0) AS average_order_value,
       return_count
FROM g
