-- ltv_from_first_payment: per arm revenue in the 8 days from each payer's first payment and up to date(E).
WITH p AS (
  SELECT order_id, user_id, event_date, type, COALESCE(revenue, 0.0) AS revenue, new_subscription, sub_date,
         expiration_date, type IN ('subscription', 'currency') AS paid
  FROM (SELECT DISTINCT * FROM purchase_log)),
arms AS (
  SELECT DISTINCT user_id, variation_id AS variation FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'
    AND CAST(event_date AS TIMESTAMP) BETWEEN TIMESTAMP '$S' AND TIMESTAMP '$E'),
d AS (SELECT user_id, event_date, SUM(revenue) AS revenue FROM p WHERE paid GROUP BY 1, 2),
anchor AS (SELECT user_id, MIN(event_date) AS a FROM d GROUP BY 1),
u AS (
  SELECT d.user_id,
         SUM(CASE WHEN d.event_date <= x.a + 7 THEN d.revenue ELSE 0 END) AS r7,
         SUM(CASE WHEN d.event_date <= DATE '$ED' THEN d.revenue ELSE 0 END) AS rend
  FROM d JOIN anchor x USING (user_id) GROUP BY 1)
SELECT a.variation, COUNT(*) AS payers, ROUND(SUM(u.r7), 4) AS revenue_7, ROUND(SUM(u.rend), 4) AS revenue_to_end,
       ROUND(SUM(u.r7) / COUNT(*), 4) AS ltv7, ROUND(SUM(u.rend) / COUNT(*), 4) AS ltv_to_end
FROM u JOIN arms a USING (user_id) GROUP BY 1
