-- Distinct pageviews per calendar date.
SELECT CAST(created_at AS DATE) AS created_date, count(DISTINCT website_pageview_id)::BIGINT AS pageviews
FROM web_pageviews GROUP BY 1
