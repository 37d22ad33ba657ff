-- arppu_total: per arm all-time paid revenue of assigned payers over payers.
WITH p AS (
  SELECT order_id, user_id, event_date, type, COALESCE(revenue, 0.0) AS revenue, new_subscription, sub_date,
         expiration_date, type IN ('subscription', 'currency') AS paid
  FROM (SELECT DISTINCT * FROM purchase_log)),
arms AS (
  SELECT DISTINCT user_id, variation_id AS variation FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'
    AND CAST(event_date AS TIMESTAMP) BETWEEN TIMESTAMP '$S' AND TIMESTAMP '$E'),
r AS (SELECT user_id, SUM(revenue) AS revenue FROM p WHERE paid GROUP BY 1)
SELECT a.variation, COUNT(*) AS payers, SUM(r.revenue) AS revenue, ROUND(SUM(r.revenue) / COUNT(*), 4) AS arppu
FROM arms a JOIN r USING (user_id) GROUP BY 1
