-- arppu_daily: per (day, arm) paid revenue by type, payers and revenue per payer.
WITH p AS (
  SELECT order_id, user_id, event_date, type, COALESCE(revenue, 0.0) AS revenue, new_subscription, sub_date,
         expiration_date, type IN ('subscription', 'currency') AS paid
  FROM (SELECT DISTINCT * FROM purchase_log)),
udr AS (
  SELECT user_id, event_date,
         SUM(CASE WHEN type = 'subscription' THEN revenue ELSE 0 END) AS subscription_revenue,
         SUM(CASE WHEN type = 'currency' THEN revenue ELSE 0 END) AS currency_revenue
  FROM p WHERE paid GROUP BY 1, 2),
arms AS (
  SELECT DISTINCT user_id, variation_id AS variation FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null')
SELECT u.event_date, a.variation, SUM(u.subscription_revenue) AS subscription_revenue,
       SUM(u.currency_revenue) AS currency_revenue, SUM(u.subscription_revenue + u.currency_revenue) AS revenue,
       COUNT(*) AS payers, COUNT(*) AS active_users,
       ROUND(SUM(u.subscription_revenue + u.currency_revenue) / COUNT(*), 4) AS arppu
FROM udr u JOIN arms a USING (user_id)
WHERE u.event_date > DATE '$SD' AND u.event_date < DATE '$ED'
GROUP BY 1, 2
