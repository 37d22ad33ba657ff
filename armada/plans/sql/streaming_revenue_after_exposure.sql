-- streaming_revenue_after_exposure: the totals that one pass over all assignments and purchases gives.
WITH a AS (
  SELECT experiment_id, user_id,
         ARG_MIN(variation_id, (timestamp_assigned, TRY_CAST(variation_id AS BIGINT) IS NULL, TRY_CAST(variation_id AS BIGINT), variation_id)) AS variation,
         CAST(MIN(timestamp_assigned) AS DATE) AS since
  FROM assignment_log WHERE variation_id IS NOT NULL AND variation_id <> 'null' GROUP BY ALL),
o AS (
  SELECT DISTINCT order_id, user_id, event_date, COALESCE(revenue, 0) AS revenue
  FROM purchase_log WHERE type IN ('subscription', 'currency')),
u AS (
  SELECT a.experiment_id, a.user_id, a.variation, COUNT(o.order_id) AS orders, COALESCE(SUM(o.revenue), 0) AS revenue
  FROM a LEFT JOIN o ON o.user_id = a.user_id AND o.event_date BETWEEN a.since AND a.since + 7 GROUP BY ALL)
SELECT experiment_id, variation, COUNT(*) AS assigned_users, COUNT(*) FILTER (orders > 0) AS payers,
       CAST(SUM(orders) AS BIGINT) AS orders, SUM(revenue) AS revenue, SUM(revenue) / COUNT(*) AS revenue_per_user
FROM u GROUP BY experiment_id, variation
