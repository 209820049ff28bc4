-- Sessions and what they bought, for every subset of source, device and landing page.
WITH opening AS (
  SELECT website_session_id, pageview_url AS landing_page FROM web_pageviews
  QUALIFY row_number() OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) = 1
), bought AS (
  SELECT website_session_id, count(DISTINCT order_id) AS orders, coalesce(sum(price_cents), 0) AS revenue_cents
  FROM web_orders LEFT JOIN (SELECT DISTINCT * FROM web_order_items) USING (order_id) GROUP BY ALL
)
SELECT utm_source, device_type, landing_page, grouping(utm_source) = 1 AS all_sources, grouping(device_type) = 1 AS all_devices,
       grouping(landing_page) = 1 AS all_pages, count(*) AS sessions, count(orders) AS ordering_sessions,
       coalesce(sum(orders), 0)::BIGINT AS orders, coalesce(sum(revenue_cents), 0)::BIGINT AS revenue_cents
FROM web_sessions LEFT JOIN opening USING (website_session_id) LEFT JOIN bought USING (website_session_id)
GROUP BY CUBE (utm_source, device_type, landing_page)
