-- One row per distinct pageview.
SELECT DISTINCT * FROM web_pageviews
