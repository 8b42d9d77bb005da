WITH clean AS (
  SELECT CAST(r.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS return_date, st.region, r.store_id, st.store_name,
         p.category, p.sub_category, p.brand, r.product_id, p.product_name, r.return_reason, r.return_status,
         r.return_id, r.customer_id, r.return_quantity, r.refund_amount,
         CASE WHEN r.return_status = 'REFUNDED' THEN r.refund_amount ELSE 0 END AS completed_refund_amount
  FROM return_events_raw r
  LEFT JOIN customers_raw c ON c.customer_id = r.customer_id
  LEFT JOIN products_raw p ON p.product_id = r.product_id
  LEFT JOIN stores_raw st ON st.store_id = r.store_id
  WHERE r.return_quantity > 0 AND r.refund_amount >= 0 AND r.return_id IS NOT NULL
)
SELECT return_date, region, store_id, store_name, category, sub_category, brand, product_id, product_name,
       return_reason, return_status, COUNT(DISTINCT return_id) AS return_count,
       COUNT(DISTINCT customer_id) AS impacted_customers, CAST(SUM(return_quantity) AS BIGINT) AS returned_quantity,
       CAST(SUM(refund_amount) AS DECIMAL(38,2)) AS requested_refund_amount,
       CAST(SUM(completed_refund_amount) AS DECIMAL(38,2)) AS completed_refund_amount,
       AVG(CAST(refund_amount AS DOUBLE)) AS average_refund_amount
FROM clean
GROUP BY return_date, region, store_id, store_name, category, sub_category, brand, product_id, product_name,
         return_reason, return_status
