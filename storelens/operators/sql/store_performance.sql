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
), s AS (
  SELECT store_id, COUNT(DISTINCT transaction_id) AS total_orders, COUNT(DISTINCT customer_id) AS unique_customers,
         SUM(quantity) AS units_sold, SUM(total_amount) AS total_revenue, SUM(gross_profit) AS gross_profit,
         SUM(net_sales_before_tax) AS net, AVG(CAST(total_amount AS DOUBLE)) AS average_order_value
  FROM unified GROUP BY store_id
), r AS (
  SELECT store_id, COUNT(DISTINCT return_id) AS return_count, SUM(completed_refund_amount) AS refunded_amount
  FROM returns_clean GROUP BY store_id
), i AS (
  SELECT store_id, COUNT(*) AS inventory_records,
         COUNT(*) FILTER (WHERE inventory_status = 'STOCK_OUT') AS stockout_count,
         COUNT(*) FILTER (WHERE inventory_status = 'UNDERSTOCK') AS understock_count,
         COUNT(*) FILTER (WHERE inventory_status = 'OVERSTOCK') AS overstock_count,
         COUNT(*) FILTER (WHERE inventory_status = 'HEALTHY') AS healthy_inventory_count
  FROM positions GROUP BY store_id
), base AS (
  SELECT d.store_id, d.store_name, d.city, d.state, d.region, d.store_type,
         CAST(COALESCE(s.total_orders, 0) AS BIGINT) AS total_orders,
         CAST(COALESCE(s.unique_customers, 0) AS BIGINT) AS unique_customers,
         CAST(COALESCE(s.units_sold, 0) AS BIGINT) AS units_sold,
         CAST(COALESCE(s.total_revenue, 0) AS DECIMAL(38,2)) AS total_revenue,
         CAST(COALESCE(s.gross_profit, 0) AS DECIMAL(38,2)) AS gross_profit,
         COALESCE(CAST(s.gross_profit AS DOUBLE) / NULLIF(CAST(s.net AS DOUBLE), 0), 0.0) AS gross_margin,
         COALESCE(s.average_order_value, 0.0) AS average_order_value,
         CAST(COALESCE(r.return_count, 0) AS BIGINT) AS return_count,
         CAST(COALESCE(r.refunded_amount, 0) AS DECIMAL(38,2)) AS refunded_amount,
         CAST(COALESCE(i.inventory_records, 0) AS BIGINT) AS inventory_records,
         CAST(COALESCE(i.stockout_count, 0) AS BIGINT) AS stockout_count,
         CAST(COALESCE(i.understock_count, 0) AS BIGINT) AS understock_count,
         CAST(COALESCE(i.overstock_count, 0) AS BIGINT) AS overstock_count,
         CAST(COALESCE(i.healthy_inventory_count, 0) AS BIGINT) AS healthy_inventory_count
  FROM stores_raw d
  LEFT JOIN s ON s.store_id = d.store_id
  LEFT JOIN r ON r.store_id = d.store_id
  LEFT JOIN i ON i.store_id = d.store_id
), rated AS (
  SELECT *, CAST(return_count AS DOUBLE) / NULLIF(CAST(total_orders AS DOUBLE), 0) AS return_rate,
         MAX(CAST(total_revenue AS DOUBLE)) OVER () AS max_rev, MAX(CAST(gross_profit AS DOUBLE)) OVER () AS max_profit
  FROM base
), scored AS (
  SELECT *,
         40.0 * (CAST(total_revenue AS DOUBLE) / NULLIF(max_rev, 0))
         + 30.0 * (CAST(gross_profit AS DOUBLE) / NULLIF(max_profit, 0))
         + 20.0 * (1.0 - CASE WHEN return_rate IS NULL THEN NULL ELSE LEAST(return_rate, 1.0) END)
         + 10.0 * (CAST(healthy_inventory_count AS DOUBLE) / NULLIF(CAST(inventory_records AS DOUBLE), 0)) AS raw
  FROM rated
)
SELECT store_id, store_name, city, state, region, store_type, total_orders, unique_customers, units_sold,
       total_revenue, gross_profit, gross_margin, average_order_value, return_count, refunded_amount, return_rate,
       inventory_records, stockout_count, understock_count, overstock_count, healthy_inventory_count,
       ROUND(CASE WHEN raw IS NULL THEN NULL ELSE LEAST(100.0, raw) END, 2) AS store_performance_score
FROM scored
