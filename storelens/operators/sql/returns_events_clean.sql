SELECT r.event_id, r.return_id, r.event_timestamp, CAST(r.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS return_date,
       r.transaction_id, r.customer_id, c.customer_name, c.loyalty_tier, r.product_id, p.product_name, p.category,
       p.sub_category, p.brand, r.store_id, st.store_name, st.region, r.return_quantity, r.refund_amount,
       r.return_reason, r.return_status,
       CAST(CASE WHEN r.return_status = 'REFUNDED' THEN r.refund_amount ELSE 0 END AS DECIMAL(18,2))
           AS completed_refund_amount
FROM return_events_raw r
LEFT JOIN customers_raw c ON c.customer_id = r.customer_id
LEFT JOIN products_raw p ON p.product_id = r.product_id
LEFT JOIN stores_raw st ON st.store_id = r.store_id
WHERE r.return_quantity > 0 AND r.refund_amount >= 0 AND r.return_id IS NOT NULL
