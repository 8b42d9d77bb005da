SELECT s.transaction_id, s.product_id
FROM sales_raw_enterprise s
WHERE s.product_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM products_raw p WHERE p.product_id = s.product_id)
