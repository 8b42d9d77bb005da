SELECT event_id, event_timestamp, campaign_id, campaign_name, product_id, category, region, discount_percent,
       campaign_status, start_date, end_date, CAST(end_date - start_date + 1 AS BIGINT) AS campaign_duration_days,
       COALESCE(start_date <= DATE '2026-06-30' AND DATE '2026-06-30' <= end_date AND campaign_status = 'ACTIVE', FALSE)
           AS is_currently_active
FROM promotion_events_raw
WHERE campaign_id IS NOT NULL AND discount_percent BETWEEN 0 AND 100 AND end_date >= start_date
