SELECT i.store_id, s.store_name, s.region, i.product_id, p.product_name, p.category, p.brand,
       i.current_stock, i.warehouse_stock, i.reorder_level,
       CASE WHEN i.current_stock = 0 THEN 'Stock Out'
            WHEN i.current_stock < i.reorder_level THEN 'Understock'
            WHEN i.current_stock > 5 * i.reorder_level THEN 'Overstock'
            ELSE 'Healthy' END AS inventory_status,
       COALESCE(i.current_stock < i.reorder_level, FALSE) AS reorder_required
FROM inventory_raw_enterprise i
LEFT JOIN stores_raw s ON s.store_id = i.store_id
LEFT JOIN products_raw p ON p.product_id = i.product_id
