-- Bounce rate over all sessions of the pageview stream.
WITH n AS (SELECT website_session_id, count(DISTINCT website_pageview_id) AS c FROM web_pageviews GROUP BY 1)
SELECT count(*) FILTER (WHERE c = 1)::BIGINT AS bounced_sessions, count(*)::BIGINT AS sessions,
       ((20000 * count(*) FILTER (WHERE c = 1) + count(*)) // nullif(2 * count(*), 0))::DOUBLE / 10000 AS bounced_rate
FROM n
