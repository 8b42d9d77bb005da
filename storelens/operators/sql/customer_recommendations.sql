WITH baskets AS (
  SELECT DISTINCT s.customer_id, s.product_id, p.product_name, p.category
  FROM sales_raw_enterprise s LEFT JOIN products_raw p ON p.product_id = s.product_id
  WHERE s.quantity > 0 AND s.unit_price > 0 AND s.customer_id IS NOT NULL AND s.product_id IS NOT NULL
), named_pairs AS (
  SELECT a.product_id, b.product_id AS recommended_product_id, COUNT(DISTINCT a.customer_id) AS n
  FROM baskets a JOIN baskets b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, a.product_name, a.category, b.product_id, b.product_name, b.category
), recommended AS (
  SELECT DISTINCT product_id, recommended_product_id
  FROM (SELECT *, RANK() OVER (PARTITION BY product_id ORDER BY n DESC) AS r FROM named_pairs) WHERE r <= 5
), bought AS (
  SELECT DISTINCT customer_id, product_id FROM baskets
), common AS (
  SELECT a.product_id, b.product_id AS recommended_product_id, COUNT(*) AS n
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY 1, 2
), scores AS (
  SELECT b.customer_id, r.recommended_product_id, CAST(SUM(c.n) AS BIGINT) AS score
  FROM bought b JOIN recommended r USING (product_id) JOIN common c USING (product_id, recommended_product_id)
  WHERE NOT EXISTS (SELECT 1 FROM bought x WHERE x.customer_id = b.customer_id AND x.product_id = r.recommended_product_id)
  GROUP BY 1, 2
), ranked AS (
  SELECT customer_id, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, recommended_product_id)
         AS recommendation_rank, recommended_product_id, score
  FROM scores
)
SELECT * FROM ranked WHERE recommendation_rank <= 5
