SELECT s.transaction_id, s.customer_id
FROM sales_raw_enterprise s
WHERE s.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customers_raw c WHERE c.customer_id = s.customer_id)
