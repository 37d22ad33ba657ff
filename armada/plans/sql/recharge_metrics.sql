-- recharge_metrics: per arm currency orders, payers and revenue with ratios over assigned users.
WITH p AS (
  SELECT order_id, user_id, event_date, type, COALESCE(revenue, 0.0) AS revenue, new_subscription, sub_date,
         expiration_date, type IN ('subscription', 'currency') AS paid
  FROM (SELECT DISTINCT * FROM purchase_log)),
arms AS (
  SELECT DISTINCT user_id, variation_id AS variation FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'
    AND CAST(event_date AS TIMESTAMP) BETWEEN TIMESTAMP '$S' AND TIMESTAMP '$E'),
u AS (
  SELECT user_id, COUNT(*) AS orders, SUM(revenue) AS revenue FROM p
  WHERE type = 'currency' AND CAST(event_date AS TIMESTAMP) BETWEEN TIMESTAMP '$S' AND TIMESTAMP '$E'
  GROUP BY 1),
g AS (
  SELECT a.variation, COUNT(*) AS assigned_users, COALESCE(SUM(u.orders), 0)::BIGINT AS orders,
         COUNT(u.orders) AS payers, COALESCE(SUM(u.revenue), 0.0) AS revenue
  FROM arms a LEFT JOIN u USING (user_id) GROUP BY 1)
SELECT variation, assigned_users, orders, payers, revenue,
       CASE WHEN orders > 0 THEN revenue / assigned_users END AS arpu,
       CASE WHEN orders > 0 THEN payers::DOUBLE / assigned_users END AS conversion,
       CASE WHEN orders > 0 THEN orders::DOUBLE / payers END AS orders_per_payer
FROM g
