-- ltv_daily: per (arm, purchase day on or after exposure) payers, revenue, 7-day LTV and revenue per payer.
WITH p AS (
  SELECT order_id, user_id, event_date, type, COALESCE(revenue, 0.0) AS revenue, new_subscription, sub_date,
         expiration_date, type IN ('subscription', 'currency') AS paid
  FROM (SELECT DISTINCT * FROM purchase_log)),
exposure AS (
  SELECT user_id, variation_id AS variation, MIN(event_date) AS first_date FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'
    AND CAST(event_date AS TIMESTAMP) BETWEEN TIMESTAMP '$S' AND TIMESTAMP '$E'
  GROUP BY 1, 2),
rows AS (
  SELECT e.variation, d.user_id, d.event_date, d.revenue, d.event_date - e.first_date AS offset_days
  FROM (SELECT user_id, event_date, SUM(revenue) AS revenue FROM p WHERE paid AND event_date <= DATE '$ED' GROUP BY 1, 2) d
  JOIN exposure e USING (user_id)
  WHERE d.event_date >= e.first_date),
kept AS (SELECT * FROM rows WHERE event_date > (SELECT MIN(event_date) FROM rows)),
ltv AS (
  SELECT variation, event_date, COUNT(*) AS payers, ROUND(SUM(revenue), 4) AS revenue,
         ROUND(SUM(CASE WHEN offset_days <= 7 THEN revenue ELSE 0 END) / COUNT(*), 4) AS ltv7,
         ROUND(SUM(revenue) / COUNT(*), 4) AS arppu
  FROM kept GROUP BY 1, 2)
SELECT * FROM ltv
