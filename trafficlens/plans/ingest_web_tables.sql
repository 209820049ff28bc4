-- Rows, distinct ids and NULL ids per input table.
SELECT 'web_sessions' AS table_name, count(*)::BIGINT AS row_count,
       count(DISTINCT website_session_id)::BIGINT AS distinct_ids,
       count(*) FILTER (WHERE website_session_id IS NULL)::BIGINT AS null_ids
FROM web_sessions
UNION ALL
SELECT 'web_pageviews', count(*), count(DISTINCT website_pageview_id),
       count(*) FILTER (WHERE website_pageview_id IS NULL)
FROM web_pageviews
UNION ALL
SELECT 'web_orders', count(*), count(DISTINCT order_id), count(*) FILTER (WHERE order_id IS NULL)
FROM web_orders
