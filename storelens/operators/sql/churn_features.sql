WITH esc AS (
  SELECT s.transaction_id, s.transaction_timestamp, CAST(s.transaction_timestamp AT TIME ZONE 'UTC' AS DATE) AS sales_date,
         s.customer_id, s.product_id, s.quantity, s.total_amount, c.customer_name, c.gender, c.age,
         c.city AS customer_city, c.state AS customer_state, c.loyalty_tier, p.product_name, p.category, st.region,
         r.transaction_id IS NOT NULL AS is_returned
  FROM sales_raw_enterprise s
  LEFT JOIN customers_raw c ON c.customer_id = s.customer_id
  LEFT JOIN products_raw p ON p.product_id = s.product_id
  LEFT JOIN stores_raw st ON st.store_id = s.store_id
  LEFT JOIN returns_raw r ON r.transaction_id = s.transaction_id
  WHERE s.quantity > 0 AND s.unit_price > 0
)
SELECT customer_id, COUNT(DISTINCT transaction_id) AS order_count,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS lifetime_value, AVG(CAST(total_amount AS DOUBLE)) AS avg_order_value,
       CAST(DATE '2026-06-30' - MAX(sales_date) AS BIGINT) AS recency_days,
       COUNT(DISTINCT category) AS category_diversity,
       CAST(COUNT(*) FILTER (WHERE is_returned) AS BIGINT) AS return_count,
       CAST(CASE WHEN DATE '2026-06-30' - MAX(sales_date) > 120 THEN 1 ELSE 0 END AS INTEGER) AS churn_label
FROM esc
GROUP BY customer_id
