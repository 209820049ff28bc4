-- Orders with the source, device and landing page of their session, and what they are worth.
WITH item AS (SELECT DISTINCT * FROM web_order_items)
SELECT o.order_id, o.created_at, o.website_session_id, s.utm_source, s.utm_campaign, s.device_type,
  (SELECT DISTINCT p.pageview_url FROM web_pageviews p WHERE p.website_pageview_id = l.first_id) AS landing_page,
  count(i.order_item_id) AS items,
  coalesce(sum(i.price_cents), 0)::BIGINT AS revenue_cents,
  coalesce(sum(i.price_cents - i.cost_cents), 0)::BIGINT AS margin_cents
FROM web_orders o
LEFT JOIN web_sessions s USING (website_session_id)
LEFT JOIN (SELECT website_session_id, min(website_pageview_id) AS first_id FROM web_pageviews GROUP BY 1) l
  USING (website_session_id)
LEFT JOIN item i ON i.order_id = o.order_id
GROUP BY ALL
