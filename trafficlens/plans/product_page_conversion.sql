-- Sessions that viewed a product's page, and those of them that ordered the product.
WITH page AS (SELECT DISTINCT product_page FROM web_order_items WHERE product_page IS NOT NULL),
buyer AS (
  SELECT DISTINCT i.product_page, o.website_session_id FROM web_order_items i JOIN web_orders o USING (order_id)
), counted AS (
  SELECT g.product_page, count(DISTINCT p.website_session_id) AS viewing_sessions,
    count(DISTINCT b.website_session_id) AS buying_sessions
  FROM page g
  LEFT JOIN web_pageviews p ON p.pageview_url = g.product_page
  LEFT JOIN buyer b ON b.product_page = g.product_page AND b.website_session_id = p.website_session_id
  GROUP BY 1
)
SELECT *, CASE WHEN viewing_sessions > 0
  THEN ((buying_sessions * 20000 + viewing_sessions) // (2 * viewing_sessions)) / 10000.0::DOUBLE END AS conversion_rate
FROM counted
