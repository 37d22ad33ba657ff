-- arpu_daily: per (day, arm) revenue of same-day-attributed user-days over users with a page view that day.
WITH p AS (
  SELECT order_id, user_id, event_date, type, COALESCE(revenue, 0.0) AS revenue, new_subscription, sub_date,
         expiration_date, type IN ('subscription', 'currency') AS paid
  FROM (SELECT DISTINCT * FROM purchase_log)),
udr AS (
  SELECT user_id, event_date,
         SUM(CASE WHEN type = 'subscription' THEN revenue ELSE 0 END) AS subscription_revenue,
         SUM(CASE WHEN type = 'currency' THEN revenue ELSE 0 END) AS currency_revenue
  FROM p WHERE paid GROUP BY 1, 2),
day_arms AS (
  SELECT DISTINCT user_id, event_date, variation_id AS variation FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'),
rev AS (
  SELECT u.event_date, a.variation, SUM(u.subscription_revenue + u.currency_revenue) AS revenue
  FROM udr u JOIN day_arms a USING (user_id, event_date)
  WHERE u.event_date > DATE '$SD' AND u.event_date < DATE '$ED' GROUP BY 1, 2),
act AS (
  SELECT v.event_date, a.variation, COUNT(DISTINCT v.user_id) AS active_users
  FROM (SELECT DISTINCT user_id, event_date FROM ui_event_log
        WHERE event_name = 'page_view' AND event_date > DATE '$SD' AND event_date < DATE '$ED') v
  JOIN day_arms a USING (user_id, event_date) GROUP BY 1, 2)
SELECT act.event_date, act.variation, COALESCE(rev.revenue, 0.0) AS revenue, act.active_users,
       ROUND(COALESCE(rev.revenue, 0.0) / act.active_users, 4) AS arpu
FROM act LEFT JOIN rev USING (event_date, variation)
