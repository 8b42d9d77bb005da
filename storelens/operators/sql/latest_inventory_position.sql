WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY store_id, product_id
                               ORDER BY event_timestamp DESC NULLS LAST, event_id DESC NULLS LAST) AS rn
  FROM inventory_events_raw
), latest AS (
  SELECT store_id, product_id, current_stock, warehouse_stock, reorder_level, event_timestamp AS last_updated,
         change_reason, 'STREAMING' AS source_system
  FROM ranked WHERE rn = 1
), positions AS (
  SELECT * FROM latest
  UNION ALL
  SELECT i.store_id, i.product_id, i.current_stock, i.warehouse_stock, i.reorder_level, i.last_updated,
         'BATCH_LOAD', 'BATCH'
  FROM inventory_raw_enterprise i
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.store_id = i.store_id AND l.product_id = i.product_id)
)
SELECT x.store_id, x.product_id, st.store_name, st.city AS store_city, st.state AS store_state, st.region,
       st.store_type, p.product_name, p.category, p.sub_category, p.brand, x.current_stock, x.warehouse_stock,
       x.reorder_level, x.last_updated, x.change_reason, x.source_system,
       CASE WHEN x.current_stock = 0 THEN 'STOCK_OUT' WHEN x.current_stock < x.reorder_level THEN 'UNDERSTOCK'
            WHEN x.current_stock > 5 * x.reorder_level THEN 'OVERSTOCK' ELSE 'HEALTHY' END AS inventory_status,
       COALESCE(x.current_stock < x.reorder_level, FALSE) AS reorder_required,
       CASE WHEN x.current_stock IS NULL OR x.reorder_level IS NULL THEN NULL
            ELSE GREATEST(3 * x.reorder_level - x.current_stock, 0) END AS recommended_reorder_quantity
FROM positions x
LEFT JOIN stores_raw st ON st.store_id = x.store_id
LEFT JOIN products_raw p ON p.product_id = x.product_id
