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
), campaigns AS (
  SELECT event_id, event_timestamp, campaign_id, campaign_name, product_id, category, region, discount_percent,
         campaign_status, start_date, end_date
  FROM promotion_events_raw
  WHERE campaign_id IS NOT NULL AND discount_percent BETWEEN 0 AND 100 AND end_date >= start_date
), sales AS (
  SELECT *, ROW_NUMBER() OVER () AS sale_row FROM unified
), matches AS (
  SELECT s.sale_row, s.transaction_id, s.customer_id, s.quantity, s.total_amount, s.gross_profit,
         c.campaign_id, c.campaign_name, c.region, c.category, c.product_id AS campaign_product_id,
         c.discount_percent, c.start_date, c.end_date, c.campaign_status,
         ROW_NUMBER() OVER (PARTITION BY s.sale_row
                            ORDER BY c.discount_percent DESC, c.event_timestamp DESC NULLS LAST,
                                     c.event_id DESC NULLS LAST) AS rn
  FROM sales s
  JOIN campaigns c ON s.region = c.region AND s.sales_date BETWEEN c.start_date AND c.end_date
                  AND (s.product_id = c.product_id OR s.category = c.category)
), credited AS (SELECT * FROM matches WHERE rn = 1)
SELECT campaign_id, campaign_name, region, category, campaign_product_id, discount_percent, start_date, end_date,
       campaign_status, COUNT(DISTINCT transaction_id) AS attributed_orders,
       COUNT(DISTINCT customer_id) AS attributed_customers, CAST(SUM(quantity) AS BIGINT) AS attributed_units,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS attributed_revenue,
       CAST(SUM(gross_profit) AS DECIMAL(38,2)) AS attributed_profit,
       CAST(SUM(gross_profit) AS DOUBLE) / NULLIF(CAST(SUM(total_amount) AS DOUBLE), 0) AS attributed_margin,
       'ESTIMATED_ATTRIBUTION' AS attribution_method
FROM credited
GROUP BY campaign_id, campaign_name, region, category, campaign_product_id, discount_percent, start_date, end_date,
         campaign_status
