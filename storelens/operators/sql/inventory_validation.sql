SELECT *
FROM inventory_raw_enterprise
WHERE current_stock < 0
