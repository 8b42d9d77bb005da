WITH esc AS (
  SELECT s.transaction_id, CAST(s.transaction_timestamp AT TIME ZONE 'UTC' AS DATE) AS sales_date, s.customer_id,
         s.total_amount, c.customer_name, c.gender, c.age, c.city AS customer_city, c.state AS customer_state,
         c.loyalty_tier
  FROM sales_raw_enterprise s
  LEFT JOIN customers_raw c ON c.customer_id = s.customer_id
  LEFT JOIN products_raw p ON p.product_id = s.product_id
  LEFT JOIN stores_raw st ON st.store_id = s.store_id
  LEFT JOIN returns_raw r ON r.transaction_id = s.transaction_id
  WHERE s.quantity > 0 AND s.unit_price > 0
), kpi AS (
  SELECT customer_id, loyalty_tier, gender, customer_state, COUNT(DISTINCT transaction_id) AS total_orders,
         SUM(total_amount) AS customer_lifetime_value, AVG(CAST(total_amount AS DOUBLE)) AS average_spend,
         CASE WHEN DATE '2026-06-30' - MAX(sales_date) > 120 THEN 'High Churn Risk'
              WHEN DATE '2026-06-30' - MAX(sales_date) > 60 THEN 'Medium Churn Risk'
              ELSE 'Low Churn Risk' END AS churn_risk_segment
  FROM esc
  GROUP BY customer_id, customer_name, loyalty_tier, gender, age, customer_city, customer_state
), g AS (
  SELECT k_tier, k_risk, k_state, k_gender, k_orders, GROUPING(k_tier) AS g_tier, GROUPING(k_risk) AS g_risk,
         GROUPING(k_state) AS g_state, GROUPING(k_gender) AS g_gender, GROUPING(k_orders) AS g_orders,
         COUNT(DISTINCT customer_id) AS total_customers,
         CAST(SUM(customer_lifetime_value) AS DECIMAL(38,2)) AS customer_lifetime_value,
         AVG(average_spend) AS average_spend, CAST(SUM(total_orders) AS BIGINT) AS total_orders,
         COUNT(DISTINCT CASE WHEN churn_risk_segment = 'High Churn Risk' THEN customer_id END)
             AS high_churn_risk_customers
  FROM (SELECT *, loyalty_tier AS k_tier, churn_risk_segment AS k_risk, customer_state AS k_state,
               gender AS k_gender, CAST(total_orders AS VARCHAR) AS k_orders FROM kpi)
  GROUP BY GROUPING SETS ((), (k_tier), (k_risk), (k_state), (k_gender), (k_orders))
)
SELECT CASE WHEN g_tier = 0 THEN 'loyalty_tier' WHEN g_risk = 0 THEN 'churn_risk_segment'
            WHEN g_state = 0 THEN 'customer_state' WHEN g_gender = 0 THEN 'gender'
            WHEN g_orders = 0 THEN 'total_orders' ELSE 'ALL' END AS dimension,
       CASE WHEN g_tier = 0 THEN k_tier WHEN g_risk = 0 THEN k_risk WHEN g_state = 0 THEN k_state
            WHEN g_gender = 0 THEN k_gender WHEN g_orders = 0 THEN k_orders END AS dim_value,
       total_customers, customer_lifetime_value, average_spend, total_orders, high_churn_risk_customers
FROM g
