-- The two newest of the monthly versions: sessions and pageviews up to the end of each month.
WITH months AS (
  SELECT date_trunc('month', created_at)::DATE AS month, row_number() OVER (ORDER BY 1) AS version
  FROM web_pageviews GROUP BY 1
)
SELECT m.version::INT AS version, m.month AS through_month,
  count(DISTINCT p.website_session_id) AS sessions, count(DISTINCT p.website_pageview_id) AS pageviews
FROM months m JOIN web_pageviews p ON p.created_at < m.month + INTERVAL 1 MONTH
GROUP BY 1, 2 ORDER BY 1 DESC LIMIT 2
