WITH joined AS (
  SELECT e.customer_id, c.customer_name, c.gender, c.age, c.city, c.state,
         COALESCE(e.loyalty_tier, c.loyalty_tier) AS loyalty_tier, e.customer_event_type, e.channel, e.device_type,
         e.product_id, e.session_id, e.event_timestamp, e.event_id
  FROM customer_events_raw e
  LEFT JOIN customers_raw c ON c.customer_id = e.customer_id
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id, customer_name, gender, age, city, state, loyalty_tier
                               ORDER BY event_timestamp DESC NULLS LAST, event_id DESC NULLS LAST) AS rn
  FROM joined
), agg AS (
  SELECT customer_id, customer_name, gender, age, city, state, loyalty_tier,
         COUNT(*) AS total_customer_events,
         CAST(COUNT(*) FILTER (WHERE customer_event_type = 'LOGIN') AS BIGINT) AS login_count,
         CAST(COUNT(*) FILTER (WHERE customer_event_type = 'PRODUCT_VIEW') AS BIGINT) AS product_view_count,
         CAST(COUNT(*) FILTER (WHERE customer_event_type = 'ADD_TO_CART') AS BIGINT) AS add_to_cart_count,
         CAST(COUNT(*) FILTER (WHERE customer_event_type = 'REMOVE_FROM_CART') AS BIGINT) AS remove_from_cart_count,
         CAST(COUNT(*) FILTER (WHERE customer_event_type = 'CHECKOUT_STARTED') AS BIGINT) AS checkout_started_count,
         COUNT(DISTINCT session_id) AS session_count, COUNT(DISTINCT product_id) AS unique_products_viewed,
         COUNT(DISTINCT channel) AS channel_count, MAX(event_timestamp) AS latest_customer_event_timestamp,
         MAX(CASE WHEN rn = 1 THEN channel END) AS latest_channel,
         MAX(CASE WHEN rn = 1 THEN device_type END) AS latest_device_type
  FROM ranked
  GROUP BY customer_id, customer_name, gender, age, city, state, loyalty_tier
)
SELECT *, CAST(add_to_cart_count AS DOUBLE) / NULLIF(CAST(product_view_count AS DOUBLE), 0) AS view_to_cart_rate,
       CAST(checkout_started_count AS DOUBLE) / NULLIF(CAST(add_to_cart_count AS DOUBLE), 0) AS cart_to_checkout_rate
FROM agg
