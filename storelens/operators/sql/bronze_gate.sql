SELECT (SELECT COUNT(*) FROM sales_raw_enterprise) > 0 AND (SELECT COUNT(*) FROM sales_events_raw) > 0 AS passed,
       (SELECT COUNT(*) FROM sales_raw_enterprise) AS batch_rows, (SELECT COUNT(*) FROM sales_events_raw) AS event_rows
