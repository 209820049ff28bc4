-- Distinct pageviews per URL before 2012-06-09, most viewed first.
SELECT pageview_url, count(DISTINCT website_pageview_id)::BIGINT AS pageviews
FROM web_pageviews
WHERE created_at < TIMESTAMP '2012-06-09 00:00:00'
GROUP BY pageview_url
ORDER BY pageviews DESC, pageview_url ASC NULLS FIRST
