WITH versions AS (
  SELECT transaction_id, transaction_timestamp AS sold_at, customer_id, product_id, store_id, quantity, unit_price, discount, tax,
         payment_method, salesperson, total_amount, 'BATCH' AS source_system, transaction_id AS source_record_id
  FROM sales_raw_enterprise
  UNION ALL
  SELECT transaction_id, event_timestamp, customer_id, product_id, store_id, quantity, unit_price, discount, tax,
         payment_method, salesperson, total_amount, 'STREAMING', event_id
  FROM sales_events_raw
), latest AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id
      ORDER BY sold_at DESC NULLS LAST, source_system DESC, source_record_id DESC NULLS LAST, customer_id DESC NULLS LAST,
               product_id DESC NULLS LAST, store_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
               discount DESC NULLS LAST, tax DESC NULLS LAST, payment_method DESC NULLS LAST,
               salesperson DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
  FROM versions
), sales AS (
  SELECT CAST(v.sold_at AT TIME ZONE 'UTC' AS DATE) AS day, st.region, v.product_id, p.category, v.quantity, v.total_amount
  FROM latest v
  LEFT JOIN customers_raw c ON c.customer_id = v.customer_id
  LEFT JOIN products_raw p ON p.product_id = v.product_id
  LEFT JOIN stores_raw st ON st.store_id = v.store_id
  WHERE v.rn = 1 AND v.quantity > 0 AND v.unit_price > 0 AND v.transaction_id IS NOT NULL
), campaigns AS (
  SELECT DISTINCT campaign_id, region, product_id, category, start_date, end_date,
         CAST(end_date - start_date + 1 AS INTEGER) AS d
  FROM promotion_events_raw
  WHERE campaign_id IS NOT NULL AND discount_percent BETWEEN 0 AND 100 AND end_date >= start_date
), span AS (SELECT MIN(day) AS first_day, MAX(day) AS last_day FROM sales
), sums AS (
  SELECT c.*, COALESCE(SUM(s.quantity) FILTER (WHERE s.day < c.start_date), 0) AS ub,
         COALESCE(SUM(s.quantity) FILTER (WHERE s.day >= c.start_date), 0) AS ud,
         COALESCE(SUM(s.total_amount) FILTER (WHERE s.day < c.start_date), 0) AS rb,
         COALESCE(SUM(s.total_amount) FILTER (WHERE s.day >= c.start_date), 0) AS rd
  FROM campaigns c
  LEFT JOIN sales s ON s.region = c.region AND (s.product_id = c.product_id OR s.category = c.category)
       AND s.day BETWEEN c.start_date - c.d AND c.end_date
  GROUP BY ALL
)
SELECT campaign_id, region, product_id, category, start_date, end_date, CAST(ub AS BIGINT) AS units_before,
       CAST(ud AS BIGINT) AS units_during, CAST(rb AS DECIMAL(38,2)) AS revenue_before,
       CAST(rd AS DECIMAL(38,2)) AS revenue_during,
       CASE WHEN start_date - d >= first_day AND end_date <= last_day
            THEN CAST(ud AS DOUBLE) / NULLIF(CAST(ub AS DOUBLE), 0) - 1 END AS unit_uplift
FROM sums CROSS JOIN span
