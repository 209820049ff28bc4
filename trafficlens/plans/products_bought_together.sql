-- Product pairs that share an order, and how much of each product's orders that is.
WITH together AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT a.order_id) AS orders
  FROM web_order_items a JOIN web_order_items b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2
), alone AS (SELECT product_id, count(DISTINCT order_id) AS n FROM web_order_items GROUP BY 1)
SELECT product_a, product_b, orders,
  ((orders * 20000 + x.n) // (2 * x.n)) / 10000.0::DOUBLE AS share_of_a,
  ((orders * 20000 + y.n) // (2 * y.n)) / 10000.0::DOUBLE AS share_of_b
FROM together JOIN alone x ON x.product_id = product_a JOIN alone y ON y.product_id = product_b
