WITH esc AS (
  SELECT s.customer_id, s.product_id, p.product_name, p.category
  FROM sales_raw_enterprise s
  LEFT JOIN customers_raw c ON c.customer_id = s.customer_id
  LEFT JOIN products_raw p ON p.product_id = s.product_id
  LEFT JOIN stores_raw st ON st.store_id = s.store_id
  LEFT JOIN returns_raw r ON r.transaction_id = s.transaction_id
  WHERE s.quantity > 0 AND s.unit_price > 0
), baskets AS (
  SELECT DISTINCT customer_id, product_id, product_name, category FROM esc
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), pairs AS (
  SELECT a.product_id, a.product_name, a.category, b.product_id AS recommended_product_id,
         b.product_name AS recommended_product_name, b.category AS recommended_category,
         COUNT(DISTINCT a.customer_id) AS common_customer_count
  FROM baskets a JOIN baskets b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(RANK() OVER (PARTITION BY product_id ORDER BY common_customer_count DESC) AS INTEGER)
             AS recommendation_rank
  FROM pairs
)
SELECT * FROM ranked WHERE recommendation_rank <= 5
