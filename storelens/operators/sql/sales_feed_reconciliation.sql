WITH fields AS (
  SELECT transaction_id, 'b' AS feed, UNNEST([
    {'f': 'customer_id', 'v': customer_id}, {'f': 'discount', 'v': CAST(discount AS VARCHAR)},
    {'f': 'payment_method', 'v': payment_method}, {'f': 'product_id', 'v': product_id},
    {'f': 'quantity', 'v': CAST(quantity AS VARCHAR)}, {'f': 'salesperson', 'v': salesperson},
    {'f': 'store_id', 'v': store_id}, {'f': 'tax', 'v': CAST(tax AS VARCHAR)},
    {'f': 'total_amount', 'v': CAST(total_amount AS VARCHAR)}, {'f': 'unit_price', 'v': CAST(unit_price AS VARCHAR)}]) AS x
  FROM sales_raw_enterprise
  UNION ALL
  SELECT transaction_id, 'e', UNNEST([
    {'f': 'customer_id', 'v': customer_id}, {'f': 'discount', 'v': CAST(discount AS VARCHAR)},
    {'f': 'payment_method', 'v': payment_method}, {'f': 'product_id', 'v': product_id},
    {'f': 'quantity', 'v': CAST(quantity AS VARCHAR)}, {'f': 'salesperson', 'v': salesperson},
    {'f': 'store_id', 'v': store_id}, {'f': 'tax', 'v': CAST(tax AS VARCHAR)},
    {'f': 'total_amount', 'v': CAST(total_amount AS VARCHAR)}, {'f': 'unit_price', 'v': CAST(unit_price AS VARCHAR)}])
  FROM sales_events_raw
), common AS (
  SELECT DISTINCT a.transaction_id, a.x.f AS field
  FROM fields a JOIN fields b ON a.transaction_id = b.transaction_id AND a.feed = 'b' AND b.feed = 'e'
   AND a.x.f = b.x.f AND a.x.v IS NOT DISTINCT FROM b.x.v
), counted AS (
  SELECT b.transaction_id, b.n AS batch_rows, e.n AS event_rows
  FROM (SELECT transaction_id, COUNT(*) AS n FROM sales_raw_enterprise GROUP BY 1) b
  JOIN (SELECT transaction_id, COUNT(*) AS n FROM sales_events_raw GROUP BY 1) e ON e.transaction_id = b.transaction_id
), names AS (
  SELECT UNNEST(['customer_id', 'discount', 'payment_method', 'product_id', 'quantity', 'salesperson', 'store_id', 'tax',
                 'total_amount', 'unit_price']) AS field
)
SELECT c.transaction_id, c.batch_rows, c.event_rows,
       COALESCE(LIST(n.field ORDER BY n.field) FILTER (WHERE m.field IS NULL), []) AS differing_fields
FROM counted c CROSS JOIN names n
LEFT JOIN common m ON m.transaction_id = c.transaction_id AND m.field = n.field
GROUP BY 1, 2, 3
