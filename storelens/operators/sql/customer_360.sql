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
), cat_ranked AS (
  SELECT customer_id, category, ROW_NUMBER() OVER (PARTITION BY customer_id
      ORDER BY sales_date DESC, transaction_timestamp DESC NULLS LAST, transaction_id DESC) AS rn
  FROM unified WHERE category IS NOT NULL
), s AS (
  SELECT customer_id, COUNT(DISTINCT transaction_id) AS total_orders, SUM(quantity) AS total_units_purchased,
         SUM(total_amount) AS clv, SUM(gross_profit) AS profit, AVG(CAST(total_amount AS DOUBLE)) AS aov,
         COUNT(DISTINCT product_id) AS products, COUNT(DISTINCT category) AS categories,
         MIN(sales_date) AS first_purchase_date, MAX(sales_date) AS last_purchase_date
  FROM unified GROUP BY customer_id
), r AS (
  SELECT customer_id, COUNT(DISTINCT return_id) AS total_returns, SUM(return_quantity) AS qty,
         SUM(completed_refund_amount) AS refund
  FROM returns_clean GROUP BY customer_id
), behavior AS (
  SELECT e.customer_id, COALESCE(e.loyalty_tier, c.loyalty_tier) AS tier, e.customer_event_type, e.channel,
         e.device_type, e.product_id, e.session_id, e.event_timestamp, e.event_id,
         c.customer_name, c.gender, c.age, c.city, c.state
  FROM customer_events_raw e LEFT JOIN customers_raw c ON c.customer_id = e.customer_id
), b_ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id, customer_name, gender, age, city, state, tier
                               ORDER BY event_timestamp DESC NULLS LAST, event_id DESC NULLS LAST) AS rn
  FROM behavior
), b AS (
  SELECT customer_id, COUNT(*) AS total_customer_events,
         COUNT(*) FILTER (WHERE customer_event_type = 'PRODUCT_VIEW') AS views,
         COUNT(*) FILTER (WHERE customer_event_type = 'ADD_TO_CART') AS adds,
         COUNT(*) FILTER (WHERE customer_event_type = 'CHECKOUT_STARTED') AS checkouts,
         COUNT(DISTINCT session_id) AS session_count, COUNT(DISTINCT product_id) AS unique_products_viewed,
         MAX(CASE WHEN rn = 1 THEN channel END) AS latest_channel,
         MAX(CASE WHEN rn = 1 THEN device_type END) AS latest_device_type
  FROM b_ranked GROUP BY customer_id, customer_name, gender, age, city, state, tier
)
SELECT c.customer_id, c.customer_name, c.gender, c.age, c.city, c.state, c.loyalty_tier, c.joining_date,
       CAST(COALESCE(s.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(s.total_units_purchased, 0) AS BIGINT) AS total_units_purchased,
       CAST(COALESCE(s.clv, 0) AS DECIMAL(38,2)) AS customer_lifetime_value,
       CAST(COALESCE(s.profit, 0) AS DECIMAL(38,2)) AS customer_lifetime_profit,
       COALESCE(s.aov, 0.0) AS average_order_value,
       CAST(COALESCE(s.products, 0) AS BIGINT) AS unique_products_purchased,
       CAST(COALESCE(s.categories, 0) AS BIGINT) AS unique_categories_purchased,
       s.first_purchase_date, s.last_purchase_date,
       CAST(DATE '2026-06-30' - s.last_purchase_date AS BIGINT) AS recency_days,
       CAST(COALESCE(r.total_returns, 0) AS BIGINT) AS total_returns,
       CAST(COALESCE(r.qty, 0) AS BIGINT) AS total_return_quantity,
       CAST(COALESCE(r.refund, 0) AS DECIMAL(38,2)) AS total_refund_amount,
       CAST(COALESCE(r.total_returns, 0) AS DOUBLE) / NULLIF(CAST(COALESCE(s.total_orders, 0) AS DOUBLE), 0)
           AS return_rate,
       CAST(COALESCE(b.total_customer_events, 0) AS BIGINT) AS total_customer_events,
       CAST(COALESCE(b.views, 0) AS BIGINT) AS product_view_count,
       CAST(COALESCE(b.adds, 0) AS BIGINT) AS add_to_cart_count,
       CAST(COALESCE(b.checkouts, 0) AS BIGINT) AS checkout_started_count,
       CAST(COALESCE(b.session_count, 0) AS BIGINT) AS session_count,
       CAST(COALESCE(b.unique_products_viewed, 0) AS BIGINT) AS unique_products_viewed,
       b.latest_channel, b.latest_device_type,
       CAST(b.adds AS DOUBLE) / NULLIF(CAST(b.views AS DOUBLE), 0) AS view_to_cart_rate,
       CAST(b.checkouts AS DOUBLE) / NULLIF(CAST(b.adds AS DOUBLE), 0) AS cart_to_checkout_rate,
       lc.category AS latest_category,
       CASE WHEN s.customer_id IS NULL THEN 'No Purchase'
            WHEN DATE '2026-06-30' - s.last_purchase_date > 120 THEN 'High'
            WHEN DATE '2026-06-30' - s.last_purchase_date > 60 THEN 'Medium' ELSE 'Low' END AS churn_risk_segment,
       CASE WHEN COALESCE(s.clv, 0) >= 100000 THEN 'High Value' WHEN COALESCE(s.clv, 0) >= 25000 THEN 'Medium Value'
            WHEN COALESCE(s.clv, 0) > 0 THEN 'Standard' ELSE 'No Purchase' END AS customer_value_segment
FROM customers_raw c
LEFT JOIN s ON s.customer_id = c.customer_id
LEFT JOIN r ON r.customer_id = c.customer_id
LEFT JOIN b ON b.customer_id = c.customer_id
LEFT JOIN cat_ranked lc ON lc.customer_id = c.customer_id AND lc.rn = 1
