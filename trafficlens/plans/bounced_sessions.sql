-- Bounced sessions with their landing page, sessions seen before 2012-06-14.
WITH f AS (
  SELECT website_session_id, min(website_pageview_id) AS first_id FROM web_pageviews
  WHERE created_at < TIMESTAMP '2012-06-14 00:00:00' GROUP BY website_session_id
), l AS (
  SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page
  FROM f JOIN web_pageviews p ON p.website_pageview_id = f.first_id
)
SELECT l.website_session_id, l.landing_page, count(DISTINCT p.website_pageview_id)::BIGINT AS pageview_count
FROM l JOIN web_pageviews p USING (website_session_id)
GROUP BY l.website_session_id, l.landing_page
HAVING count(DISTINCT p.website_pageview_id) = 1
