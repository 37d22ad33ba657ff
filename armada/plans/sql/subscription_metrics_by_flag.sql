-- subscription_metrics_by_flag: per arm new and renewing subscribers from purchase flags, revenue and renewal rate.
WITH p AS (
  SELECT order_id, user_id, event_date, type, COALESCE(revenue, 0.0) AS revenue, new_subscription, sub_date,
         expiration_date, type IN ('subscription', 'currency') AS paid
  FROM (SELECT DISTINCT * FROM purchase_log)),
arms AS (
  SELECT DISTINCT user_id, variation_id AS variation FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'
    AND CAST(event_date AS TIMESTAMP) BETWEEN TIMESTAMP '$S' AND TIMESTAMP '$E'),
s AS (SELECT *, (sub_date AT TIME ZONE 'UTC') BETWEEN TIMESTAMP '$S' AND TIMESTAMP '$E' AS in_win FROM p WHERE type = 'subscription'),
u AS (
  SELECT user_id, MAX(CASE WHEN in_win AND new_subscription THEN 1 ELSE 0 END) AS new,
         MAX(CASE WHEN in_win AND NOT new_subscription THEN 1 ELSE 0 END) AS renew,
         SUM(CASE WHEN in_win THEN revenue ELSE 0 END) AS revenue,
         MAX(CASE WHEN (expiration_date AT TIME ZONE 'UTC') BETWEEN TIMESTAMP '$S' AND TIMESTAMP '$E' THEN 1 ELSE 0 END) AS due
  FROM s GROUP BY 1),
g AS (
  SELECT a.variation, COUNT(*) AS assigned_users, COUNT(CASE WHEN u.new = 1 THEN 1 END) AS new_users,
         COALESCE(SUM(u.revenue), 0.0) AS revenue, COUNT(CASE WHEN u.renew = 1 THEN 1 END) AS renewing_users,
         COUNT(CASE WHEN u.due = 1 THEN 1 END) AS due_users
  FROM arms a LEFT JOIN u USING (user_id) GROUP BY 1)
SELECT variation, assigned_users, new_users, new_users::DOUBLE / assigned_users AS new_rate, revenue,
       revenue / assigned_users AS arpu, renewing_users, due_users,
       CASE WHEN due_users > 0 THEN renewing_users::DOUBLE / due_users END AS renewal_rate
FROM g
