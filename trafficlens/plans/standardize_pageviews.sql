-- Distinct pageviews with the page apart from the query string. The class lists Unicode white space.
WITH cut AS (
  SELECT DISTINCT website_pageview_id, created_at, website_session_id, pageview_url,
    regexp_extract(pageview_url, '^[^?]*') AS path,
    '\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}' AS space
  FROM web_pageviews
), page AS (
  SELECT *, lower(regexp_replace(regexp_replace(path, '^[' || space || ']+', ''), '[/' || space || ']+$', '')) AS page
  FROM cut
)
SELECT website_pageview_id, created_at, website_session_id, pageview_url,
  CASE WHEN pageview_url IS NOT NULL THEN coalesce(nullif(page, ''), '/') END AS page,
  CASE WHEN contains(pageview_url, '?') THEN substr(pageview_url, instr(pageview_url, '?') + 1) END AS query
FROM page
