-- Sales per product and month of the order, with the product's share of the month's revenue.
WITH sold AS (
  SELECT DISTINCT i.*, date_trunc('month', o.created_at)::DATE AS month
  FROM web_order_items i LEFT JOIN web_orders o USING (order_id)
), summed AS (
  SELECT month, product_id, count(*) AS items, count(DISTINCT order_id) AS orders,
    sum(price_cents)::BIGINT AS revenue_cents, coalesce(sum(price_cents - cost_cents), 0)::BIGINT AS margin_cents
  FROM sold GROUP BY 1, 2
), shared AS (SELECT *, (sum(revenue_cents) OVER (PARTITION BY month))::BIGINT AS total FROM summed)
SELECT * EXCLUDE (total),
  CASE WHEN total > 0 THEN ((revenue_cents * 20000 + total) // (2 * total)) / 10000.0::DOUBLE END AS revenue_share
FROM shared
