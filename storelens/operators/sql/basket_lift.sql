WITH esc AS (
  SELECT s.customer_id, s.product_id, p.product_name, p.category
  FROM sales_raw_enterprise s
  LEFT JOIN customers_raw c ON c.customer_id = s.customer_id
  LEFT JOIN products_raw p ON p.product_id = s.product_id
  LEFT JOIN stores_raw st ON st.store_id = s.store_id
  LEFT JOIN returns_raw r ON r.transaction_id = s.transaction_id
  WHERE s.quantity > 0 AND s.unit_price > 0
), baskets AS (
  SELECT DISTINCT customer_id, product_id FROM esc WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), per_product AS (
  SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY product_id
), pairs AS (
  SELECT a.product_id, b.product_id AS recommended_product_id, COUNT(*) AS common_customers
  FROM baskets a JOIN baskets b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, b.product_id
), total AS (SELECT COUNT(DISTINCT customer_id) AS n FROM baskets)
SELECT p.product_id, p.recommended_product_id, p.common_customers, a.n AS customers_a, b.n AS customers_b,
       t.n AS total_customers,
       CAST(p.common_customers AS DOUBLE) * CAST(t.n AS DOUBLE) / (CAST(a.n AS DOUBLE) * CAST(b.n AS DOUBLE)) AS lift
FROM pairs p
JOIN per_product a ON a.product_id = p.product_id
JOIN per_product b ON b.product_id = p.recommended_product_id
CROSS JOIN total t
