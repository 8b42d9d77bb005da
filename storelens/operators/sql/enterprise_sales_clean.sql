SELECT s.transaction_id, s.transaction_timestamp, CAST(s.transaction_timestamp AT TIME ZONE 'UTC' AS DATE) AS sales_date,
       s.customer_id, s.product_id, s.store_id, s.quantity, s.unit_price, s.discount, s.tax, s.total_amount,
       s.payment_method, s.salesperson, c.customer_name, c.gender, c.age, c.city AS customer_city,
       c.state AS customer_state, c.loyalty_tier, p.product_name, p.category, p.sub_category, p.brand, p.cost_price,
       p.selling_price, st.store_name, st.city AS store_city, st.state AS store_state, st.region, st.store_type,
       CAST(s.quantity * s.unit_price AS DECIMAL(38,2)) AS gross_sales,
       CAST(s.quantity * s.unit_price - s.discount AS DECIMAL(38,2)) AS net_sales,
       CAST(s.quantity * s.unit_price - s.discount - s.quantity * p.cost_price AS DECIMAL(38,2)) AS gross_profit,
       r.transaction_id IS NOT NULL AS is_returned, r.return_reason
FROM sales_raw_enterprise s
LEFT JOIN customers_raw c ON c.customer_id = s.customer_id
LEFT JOIN products_raw p ON p.product_id = s.product_id
LEFT JOIN stores_raw st ON st.store_id = s.store_id
LEFT JOIN returns_raw r ON r.transaction_id = s.transaction_id
WHERE s.quantity > 0 AND s.unit_price > 0
