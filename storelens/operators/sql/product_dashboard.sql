WITH esc AS (
  SELECT s.product_id, p.product_name, p.category, p.sub_category, p.brand, s.quantity,
         s.quantity * s.unit_price - s.discount AS net_sales,
         s.quantity * s.unit_price - s.discount - s.quantity * p.cost_price AS gross_profit,
         r.transaction_id IS NOT NULL AS is_returned
  FROM sales_raw_enterprise s
  LEFT JOIN customers_raw c ON c.customer_id = s.customer_id
  LEFT JOIN products_raw p ON p.product_id = s.product_id
  LEFT JOIN stores_raw st ON st.store_id = s.store_id
  LEFT JOIN returns_raw r ON r.transaction_id = s.transaction_id
  WHERE s.quantity > 0 AND s.unit_price > 0
), agg AS (
  SELECT product_id, product_name, category, sub_category, brand,
         CAST(SUM(quantity) AS BIGINT) AS total_units_sold,
         CAST(SUM(net_sales) AS DECIMAL(38,2)) AS total_net_sales,
         CAST(SUM(gross_profit) AS DECIMAL(38,2)) AS total_profit,
         CAST(COUNT(*) FILTER (WHERE is_returned) AS BIGINT) AS return_count
  FROM esc GROUP BY product_id, product_name, category, sub_category, brand
), perf AS (
SELECT product_id, product_name, category, sub_category, brand, total_units_sold, total_net_sales, total_profit,
       CAST(total_profit AS DOUBLE) / NULLIF(CAST(total_net_sales AS DOUBLE), 0) AS margin_percent, return_count,
       CASE WHEN total_units_sold >= 200 THEN 'Fast Moving' WHEN total_units_sold >= 50 THEN 'Medium Moving'
            ELSE 'Slow Moving' END AS product_velocity
FROM agg
)
SELECT 'TOTAL' AS section, item, CAST(NULL AS INTEGER) AS item_rank, value, CAST(NULL AS DOUBLE) AS share
FROM (
  SELECT 'units' AS item, CAST(SUM(total_units_sold) AS DOUBLE) AS value FROM perf
  UNION ALL SELECT 'net_sales', CAST(SUM(total_net_sales) AS DOUBLE) FROM perf
  UNION ALL SELECT 'profit', CAST(SUM(total_profit) AS DOUBLE) FROM perf
  UNION ALL SELECT 'margin', CAST(SUM(total_profit) AS DOUBLE) / NULLIF(CAST(SUM(total_net_sales) AS DOUBLE), 0) FROM perf
  UNION ALL SELECT 'returns', CAST(SUM(return_count) AS DOUBLE) FROM perf
)
UNION ALL
SELECT 'TOP_SALES', product_id, CAST(rk AS INTEGER), CAST(total_net_sales AS DOUBLE), NULL
FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY total_net_sales DESC, product_id ASC) AS rk
      FROM perf WHERE total_net_sales IS NOT NULL) WHERE rk <= 10
UNION ALL
SELECT 'TOP_PROFIT', product_id, CAST(rk AS INTEGER), CAST(total_profit AS DOUBLE), NULL
FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY total_profit DESC, product_id ASC) AS rk
      FROM perf WHERE total_profit IS NOT NULL) WHERE rk <= 10
UNION ALL
SELECT 'VELOCITY', product_velocity, NULL, CAST(COUNT(*) AS DOUBLE), NULL FROM perf GROUP BY product_velocity
UNION ALL
SELECT 'CATEGORY', category, NULL, CAST(SUM(total_net_sales) AS DOUBLE),
       CAST(SUM(total_net_sales) AS DOUBLE) / NULLIF((SELECT CAST(SUM(total_net_sales) AS DOUBLE) FROM perf), 0)
FROM perf GROUP BY category
UNION ALL
SELECT 'BRAND', brand, NULL, CAST(SUM(total_net_sales) AS DOUBLE),
       CAST(SUM(total_net_sales) AS DOUBLE) / NULLIF((SELECT CAST(SUM(total_net_sales) AS DOUBLE) FROM perf), 0)
FROM perf GROUP BY brand
UNION ALL
SELECT 'RETURNS', product_id, NULL, CAST(return_count AS DOUBLE), NULL FROM perf WHERE return_count > 0
