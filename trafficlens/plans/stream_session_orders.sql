-- Orders per known session over both streams.
SELECT s.website_session_id, count(o.order_id)::BIGINT AS orders
FROM web_sessions s LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
GROUP BY s.website_session_id
