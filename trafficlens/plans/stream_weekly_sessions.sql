-- Segment sessions per (year, Sunday week) over the whole stream.
SELECT min(CAST(created_at AS DATE)) AS week_start_date, count(*)::BIGINT AS sessions
FROM web_sessions WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
GROUP BY year(created_at), strftime(created_at, '%U')
