WITH health AS (
  SELECT st.region, i.store_id, i.product_id, i.warehouse_stock,
         CASE WHEN i.current_stock = 0 THEN 'Stock Out' WHEN i.current_stock < i.reorder_level THEN 'Understock'
              WHEN i.current_stock > 5 * i.reorder_level THEN 'Overstock' ELSE 'Healthy' END AS inventory_status,
         COALESCE(i.current_stock < i.reorder_level, FALSE) AS reorder_required
  FROM inventory_raw_enterprise i
  LEFT JOIN stores_raw st ON st.store_id = i.store_id
  LEFT JOIN products_raw p ON p.product_id = i.product_id
), g AS (
  SELECT k_region, k_store, k_product, GROUPING(k_region) AS g_region, GROUPING(k_store) AS g_store,
         GROUPING(k_product) AS g_product,
         CAST(COUNT(*) FILTER (WHERE inventory_status = 'Stock Out') AS BIGINT) AS stock_out_count,
         CAST(COUNT(*) FILTER (WHERE inventory_status = 'Understock') AS BIGINT) AS understock_count,
         CAST(COUNT(*) FILTER (WHERE inventory_status = 'Overstock') AS BIGINT) AS overstock_count,
         CAST(COUNT(*) FILTER (WHERE inventory_status = 'Healthy') AS BIGINT) AS healthy_count,
         CAST(COUNT(*) FILTER (WHERE reorder_required) AS BIGINT) AS reorder_required_count,
         CAST(COALESCE(SUM(warehouse_stock), 0) AS BIGINT) AS warehouse_stock
  FROM (SELECT *, region AS k_region, store_id AS k_store, product_id AS k_product FROM health)
  GROUP BY GROUPING SETS ((), (k_region), (k_store), (k_product))
)
SELECT CASE WHEN g_region = 0 THEN 'region' WHEN g_store = 0 THEN 'store_id' WHEN g_product = 0 THEN 'product_id'
            ELSE 'ALL' END AS dimension,
       CASE WHEN g_region = 0 THEN k_region WHEN g_store = 0 THEN k_store WHEN g_product = 0 THEN k_product END
           AS dim_value,
       stock_out_count, understock_count, overstock_count, healthy_count, reorder_required_count, warehouse_stock
FROM g
