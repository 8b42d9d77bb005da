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
)
SELECT v.transaction_id, v.transaction_timestamp, CAST(v.transaction_timestamp AT TIME ZONE 'UTC' AS DATE) AS sales_date,
       v.customer_id, v.product_id, v.store_id, v.quantity, v.unit_price, v.discount, v.tax, v.total_amount,
       v.payment_method, v.salesperson, c.customer_name, c.gender, c.age, c.city AS customer_city,
       c.state AS customer_state, c.loyalty_tier, p.product_name, p.category, p.sub_category, p.brand, p.cost_price,
       p.selling_price, st.store_name, st.city AS store_city, st.state AS store_state, st.region, st.store_type,
       CAST(v.quantity * v.unit_price AS DECIMAL(38,2)) AS gross_sales,
       CAST(v.quantity * v.unit_price - v.discount AS DECIMAL(38,2)) AS net_sales_before_tax,
       CAST(v.quantity * v.unit_price - v.discount + v.tax AS DECIMAL(38,2)) AS calculated_total_amount,
       CAST(v.quantity * v.unit_price - v.discount - v.quantity * p.cost_price AS DECIMAL(38,2)) AS gross_profit,
       CAST(v.quantity * v.unit_price - v.discount - v.quantity * p.cost_price AS DOUBLE)
           / NULLIF(CAST(v.quantity * v.unit_price - v.discount AS DOUBLE), 0) AS gross_margin,
       v.source_system, v.source_record_id
FROM ranked v
LEFT JOIN customers_raw c ON c.customer_id = v.customer_id
LEFT JOIN products_raw p ON p.product_id = v.product_id
LEFT JOIN stores_raw st ON st.store_id = v.store_id
WHERE v.rn = 1 AND v.quantity > 0 AND v.unit_price > 0 AND v.transaction_id IS NOT NULL
