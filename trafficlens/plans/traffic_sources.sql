-- Sessions per source, campaign and referrer for session dates before 2012-04-12.
SELECT utm_source, utm_campaign, http_referer, count(website_session_id) AS sessions
FROM web_sessions
WHERE CAST(created_at AS DATE) < DATE '2012-04-12'
GROUP BY utm_source, utm_campaign, http_referer
