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
         v.customer_id, v.product_id, v.store_id, v.quantity, v.unit_price, v.total_amount, p.category, st.region,
         v.quantity * v.unit_price - v.discount AS net_sales_before_tax,
         v.quantity * v.unit_price - v.discount - v.quantity * p.cost_price AS gross_profit
  FROM ranked v
  LEFT JOIN customers_raw c ON c.customer_id = v.customer_id
  LEFT JOIN products_raw p ON p.product_id = v.product_id
  LEFT JOIN stores_raw st ON st.store_id = v.store_id
  WHERE v.rn = 1 AND v.quantity > 0 AND v.unit_price > 0 AND v.transaction_id IS NOT NULL
), returns_clean AS (
  SELECT r.return_id, r.customer_id, r.store_id, r.return_quantity,
         CAST(r.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS return_date,
         CASE WHEN r.return_status = 'REFUNDED' THEN r.refund_amount ELSE 0 END AS completed_refund_amount
  FROM return_events_raw r
  LEFT JOIN customers_raw c ON c.customer_id = r.customer_id
  LEFT JOIN products_raw p ON p.product_id = r.product_id
  LEFT JOIN stores_raw st ON st.store_id = r.store_id
  WHERE r.return_quantity > 0 AND r.refund_amount >= 0 AND r.return_id IS NOT NULL
), inv_ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY store_id, product_id
                               ORDER BY event_timestamp DESC NULLS LAST, event_id DESC NULLS LAST) AS rn
  FROM inventory_events_raw
), inv_latest AS (
  SELECT store_id, product_id, current_stock, warehouse_stock, reorder_level FROM inv_ranked WHERE rn = 1
), positions AS (
  SELECT x.store_id, x.product_id, st.store_name, st.region, p.product_name, p.category, p.brand, x.current_stock,
         x.warehouse_stock, x.reorder_level,
         CASE WHEN x.current_stock = 0 THEN 'STOCK_OUT' WHEN x.current_stock < x.reorder_level THEN 'UNDERSTOCK'
              WHEN x.current_stock > 5 * x.reorder_level THEN 'OVERSTOCK' ELSE 'HEALTHY' END AS inventory_status
  FROM (SELECT * FROM inv_latest
        UNION ALL
        SELECT i.store_id, i.product_id, i.current_stock, i.warehouse_stock, i.reorder_level
        FROM inventory_raw_enterprise i
        WHERE NOT EXISTS (SELECT 1 FROM inv_latest l WHERE l.store_id = i.store_id AND l.product_id = i.product_id)) x
  LEFT JOIN stores_raw st ON st.store_id = x.store_id
  LEFT JOIN products_raw p ON p.product_id = x.product_id
), win AS (
  SELECT * FROM unified WHERE sales_date BETWEEN DATE '2026-03-31' - 180 AND DATE '2026-03-31'
), f AS (
  SELECT customer_id, COUNT(DISTINCT transaction_id) AS order_count,
         CAST(SUM(total_amount) AS DECIMAL(38,2)) AS lifetime_value, AVG(CAST(total_amount AS DOUBLE)) AS avg_order_value,
         CAST(SUM(quantity) AS BIGINT) AS total_units, COUNT(DISTINCT category) AS category_diversity,
         COUNT(DISTINCT product_id) AS product_diversity, COUNT(DISTINCT store_id) AS store_diversity,
         MIN(sales_date) AS first_date, MAX(sales_date) AS last_date
  FROM win GROUP BY customer_id
), r AS (
  SELECT customer_id, COUNT(DISTINCT return_id) AS return_count, SUM(completed_refund_amount) AS refund_amount
  FROM returns_clean WHERE return_date BETWEEN DATE '2026-03-31' - 180 AND DATE '2026-03-31' GROUP BY customer_id
), fut AS (
  SELECT customer_id, COUNT(DISTINCT transaction_id) AS future_order_count
  FROM unified WHERE sales_date BETWEEN DATE '2026-03-31' + 1 AND DATE '2026-03-31' + 60 GROUP BY customer_id
)
SELECT f.customer_id, order_count, lifetime_value, avg_order_value, total_units, category_diversity,
       product_diversity, store_diversity, CAST(DATE '2026-03-31' - last_date AS BIGINT) AS recency_days,
       CAST(last_date - first_date AS BIGINT) AS customer_tenure_days,
       30.0 * CAST(order_count AS DOUBLE) / CAST(last_date - first_date + 1 AS DOUBLE) AS monthly_purchase_frequency,
       CAST(COALESCE(r.return_count, 0) AS BIGINT) AS return_count,
       CAST(COALESCE(r.refund_amount, 0) AS DECIMAL(38,2)) AS refund_amount,
       CAST(COALESCE(fut.future_order_count, 0) AS BIGINT) AS future_order_count,
       CAST(CASE WHEN COALESCE(fut.future_order_count, 0) = 0 THEN 1 ELSE 0 END AS INTEGER) AS churn_label,
       DATE '2026-03-31' AS observation_date
FROM f
LEFT JOIN r ON r.customer_id = f.customer_id
LEFT JOIN fut ON fut.customer_id = f.customer_id
