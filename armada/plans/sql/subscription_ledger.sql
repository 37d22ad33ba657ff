-- subscription_ledger: store notices in the window typed new, renewal or change, priced by that day's largest subscription payment.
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
  WHERE n.kind IS NOT NULL)
SELECT * FROM ledger
