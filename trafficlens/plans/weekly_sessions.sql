-- Segment sessions before 2012-05-12 per (year, Sunday week), labelled by the earliest date.
SELECT min(CAST(created_at AS DATE)) AS week_start_date,
       count(DISTINCT website_session_id)::BIGINT AS sessions
FROM web_sessions
WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand' AND created_at < TIMESTAMP '2012-05-12 00:00:00'
GROUP BY year(created_at), strftime(created_at, '%U')
