-- Distinct pageviews of sessions with at most 200 of them.
SELECT * FROM (SELECT DISTINCT * FROM web_pageviews)
QUALIFY count(*) OVER (PARTITION BY website_session_id) <= 200
