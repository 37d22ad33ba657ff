-- user_day_revenue: per user-day with a paid order, subscription, currency and total revenue.
WITH p AS (
  SELECT order_id, user_id, event_date, type, COALESCE(revenue, 0.0) AS revenue, new_subscription, sub_date,
         expiration_date, type IN ('subscription', 'currency') AS paid
  FROM (SELECT DISTINCT * FROM purchase_log)),
udr AS (
  SELECT user_id, event_date,
         SUM(CASE WHEN type = 'subscription' THEN revenue ELSE 0 END) AS subscription_revenue,
         SUM(CASE WHEN type = 'currency' THEN revenue ELSE 0 END) AS currency_revenue
  FROM p WHERE paid GROUP BY 1, 2)
SELECT user_id, event_date, subscription_revenue, currency_revenue, subscription_revenue + currency_revenue AS revenue
FROM udr
