-- Lowest pageview id per session among pageviews before 2012-06-12.
SELECT website_session_id, min(website_pageview_id) AS first_pageview_id
FROM web_pageviews WHERE created_at < TIMESTAMP '2012-06-12 00:00:00'
GROUP BY website_session_id
