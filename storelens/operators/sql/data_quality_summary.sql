SELECT (SELECT COUNT(*) FROM sales_raw_enterprise) AS "TotalSales",
       (SELECT COUNT(*) FROM customers_raw) AS "Customers",
       (SELECT COUNT(*) FROM products_raw) AS "Products",
       (SELECT COUNT(*) FROM inventory_raw_enterprise) AS "InventoryRecords"
