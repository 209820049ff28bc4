-- What each traffic source's sessions brought in.
WITH item AS (SELECT DISTINCT * FROM web_order_items),
bought AS (
  SELECT s.website_session_id AS sid, s.utm_source, s.utm_campaign, s.http_referer, o.order_id, i.price_cents, i.cost_cents
  FROM web_sessions s
  LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
  LEFT JOIN item i ON i.order_id = o.order_id
), summed AS (
  SELECT utm_source, utm_campaign, http_referer,
    count(DISTINCT sid) AS sessions, count(DISTINCT order_id) AS orders,
    coalesce(sum(price_cents), 0)::BIGINT AS revenue_cents,
    coalesce(sum(price_cents - cost_cents), 0)::BIGINT AS margin_cents
  FROM bought GROUP BY 1, 2, 3
)
SELECT *, ((revenue_cents * 20000 + sessions) // (2 * sessions)) / 10000.0::DOUBLE AS revenue_per_session FROM summed
