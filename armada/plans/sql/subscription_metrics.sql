-- subscription_metrics: per arm new subscribers and events, ledger revenue and renewal rate of due users.
WITH p AS (
  SELECT order_id, user_id, event_date, type, COALESCE(revenue, 0.0) AS revenue, new_subscription, sub_date,
         expiration_date, type IN ('subscription', 'currency') AS paid
  FROM (SELECT DISTINCT * FROM purchase_log)),
n AS (
  SELECT *, CASE
      WHEN store = 'google' AND notification_code = 4 THEN 'new'
      WHEN store = 'google' AND notification_code = 2 THEN 'renewal'
      WHEN store = 'apple' AND notification_type = 'SUBSCRIBED' THEN 'new'
      WHEN store = 'apple' AND notification_type = 'DID_RENEW' THEN 'renewal'
      WHEN store = 'apple' AND notification_type = 'DID_CHANGE_RENEWAL_PREF' THEN 'change' END AS kind
  FROM (SELECT DISTINCT * FROM store_notices)
  WHERE CAST(sub_date AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '$SD' AND DATE '$ED'),
price AS (
  SELECT user_id, event_date, MAX(revenue) AS revenue FROM p WHERE type = 'subscription' GROUP BY 1, 2),
ledger AS (
  SELECT n.notice_id, n.user_id, n.store, n.kind, n.sub_date, n.expiration_date, COALESCE(price.revenue, 0.0) AS revenue
  FROM n LEFT JOIN price ON price.user_id = n.user_id AND price.event_date = CAST(n.sub_date AT TIME ZONE 'UTC' AS DATE)
  WHERE n.kind IS NOT NULL),
arms AS (
  SELECT DISTINCT user_id, variation_id AS variation FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'
    AND event_date BETWEEN DATE '$SD' AND DATE '$ED'),
u AS (
  SELECT user_id, SUM(CASE WHEN kind = 'new' THEN 1 ELSE 0 END) AS new_events, SUM(revenue) AS revenue,
         MAX(CASE WHEN (expiration_date AT TIME ZONE 'UTC') BETWEEN TIMESTAMP '$SD 00:00:00' AND TIMESTAMP '$ED 00:00:00' THEN 1 ELSE 0 END) AS due,
         MAX(CASE WHEN kind = 'renewal' THEN 1 ELSE 0 END) AS renewed
  FROM ledger GROUP BY 1),
g AS (
  SELECT a.variation, COUNT(*) AS assigned_users, COUNT(CASE WHEN u.new_events > 0 THEN 1 END) AS new_users,
         COALESCE(SUM(u.new_events), 0)::BIGINT AS new_events, COALESCE(SUM(u.revenue), 0.0) AS revenue,
         COUNT(CASE WHEN u.due = 1 THEN 1 END) AS due_users,
         COUNT(CASE WHEN u.due = 1 AND u.renewed = 1 THEN 1 END) AS renewing_users
  FROM arms a LEFT JOIN u USING (user_id) GROUP BY 1)
SELECT variation, assigned_users, new_users, new_events, new_events::DOUBLE / assigned_users AS new_rate, revenue,
       revenue / assigned_users AS arpu, due_users, renewing_users,
       CASE WHEN due_users > 0 THEN renewing_users::DOUBLE / due_users ELSE 0.0 END AS renewal_rate
FROM g
