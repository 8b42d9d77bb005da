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
), demand AS (
  SELECT store_id, product_id, SUM(quantity) AS units, COUNT(DISTINCT sales_date) AS days
  FROM unified WHERE sales_date >= DATE '2026-06-30' - 30 GROUP BY store_id, product_id
), j AS (
  SELECT x.*, CAST(COALESCE(d.units, 0) AS BIGINT) AS units_sold_30_days,
         CAST(COALESCE(d.days, 0) AS BIGINT) AS active_sales_days,
         COALESCE(CAST(d.units AS DOUBLE) / NULLIF(CAST(d.days AS DOUBLE), 0), 0.0) AS average_daily_units
  FROM positions x
  LEFT JOIN demand d ON d.store_id = x.store_id AND d.product_id = x.product_id
), k AS (
  SELECT *, CAST(current_stock AS DOUBLE) / NULLIF(average_daily_units, 0) AS estimated_days_of_stock FROM j
)
SELECT store_id, product_id, store_name, region, product_name, category, brand, current_stock, warehouse_stock,
       reorder_level, inventory_status, units_sold_30_days, active_sales_days, average_daily_units,
       estimated_days_of_stock,
       CASE WHEN current_stock = 0 THEN 1.0 WHEN average_daily_units = 0 THEN 0.10
            WHEN estimated_days_of_stock <= 3 THEN 0.95 WHEN estimated_days_of_stock <= 7 THEN 0.75
            WHEN estimated_days_of_stock <= 14 THEN 0.40 ELSE 0.10 END AS stockout_risk_score,
       CASE WHEN COALESCE(current_stock = 0 OR estimated_days_of_stock <= 3, FALSE) THEN 'Critical'
            WHEN COALESCE(estimated_days_of_stock <= 7, FALSE) THEN 'High'
            WHEN COALESCE(current_stock < reorder_level, FALSE) THEN 'Medium' ELSE 'Low' END AS risk_level,
       CASE WHEN reorder_level IS NULL OR current_stock IS NULL THEN NULL
            ELSE CAST(GREATEST(CEIL(GREATEST(CAST(3 * reorder_level AS DOUBLE), average_daily_units * 30)
                                    - current_stock), 0) AS BIGINT) END AS optimized_reorder_quantity,
       CASE WHEN COALESCE(current_stock < reorder_level, FALSE)
                 AND COALESCE(warehouse_stock > CASE WHEN reorder_level IS NULL OR current_stock IS NULL THEN NULL
                                                     ELSE GREATEST(3 * reorder_level, current_stock) END, FALSE)
              THEN 'Transfer from warehouse'
            WHEN COALESCE(current_stock < reorder_level, FALSE) THEN 'Create purchase order'
            WHEN inventory_status = 'OVERSTOCK' THEN 'Reduce replenishment or transfer stock'
            ELSE 'No action' END AS recommended_action
FROM k
