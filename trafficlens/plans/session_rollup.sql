-- Per session of the pageview table: first pageview, landing URL, time span and count.
WITH s AS (
  SELECT website_session_id, min(website_pageview_id) AS first_pageview_id,
         min(created_at) AS first_pageview_at, max(created_at) AS last_pageview_at,
         count(DISTINCT website_pageview_id) AS pageview_count
  FROM web_pageviews GROUP BY website_session_id
)
SELECT DISTINCT s.website_session_id, s.first_pageview_id, p.pageview_url AS landing_page,
       s.first_pageview_at, s.last_pageview_at, s.pageview_count::BIGINT AS pageview_count
FROM s JOIN web_pageviews p ON p.website_pageview_id = s.first_pageview_id
