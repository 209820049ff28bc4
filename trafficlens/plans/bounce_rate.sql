-- Bounced sessions, sessions and rate over sessions with a pageview before 2012-06-14.
WITH f AS (
  SELECT website_session_id FROM web_pageviews
  WHERE created_at < TIMESTAMP '2012-06-14 00:00:00' GROUP BY website_session_id
), b AS (
  SELECT f.website_session_id FROM f JOIN web_pageviews p USING (website_session_id)
  GROUP BY f.website_session_id HAVING count(DISTINCT p.website_pageview_id) = 1
)
SELECT (SELECT count(*) FROM b)::BIGINT AS bounced_sessions,
       (SELECT count(*) FROM f)::BIGINT AS sessions,
       ((20000 * (SELECT count(*) FROM b) + (SELECT count(*) FROM f))
        // nullif(2 * (SELECT count(*) FROM f), 0))::DOUBLE / 10000 AS bounced_rate
