-- Distinct pageviews whose session exists.
SELECT DISTINCT p.* FROM web_pageviews p
WHERE EXISTS (SELECT 1 FROM web_sessions s WHERE s.website_session_id = p.website_session_id)
