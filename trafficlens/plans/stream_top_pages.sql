-- Distinct pageviews per URL over the whole stream.
SELECT pageview_url, count(DISTINCT website_pageview_id)::BIGINT AS pageviews FROM web_pageviews GROUP BY pageview_url
