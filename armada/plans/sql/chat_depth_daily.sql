-- chat_depth_daily: per (event_date, arm) chat rounds, users and bots; each message takes the lowest arm assigned that day.
WITH ranked AS (
  SELECT user_id, event_date, variation_id AS variation,
         ROW_NUMBER() OVER (PARTITION BY user_id, event_date
                            ORDER BY TRY_CAST(variation_id AS BIGINT) IS NULL, TRY_CAST(variation_id AS BIGINT), variation_id) AS rk
  FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'),
day_arm AS (SELECT user_id, event_date, variation FROM ranked WHERE rk = 1),
msgs AS (
  SELECT DISTINCT event_id, user_id, bot_id, event_date FROM chat_send_log
  WHERE event_date > DATE '$SD' AND event_date < DATE '$ED'),
g AS (
  SELECT m.event_date, a.variation, COUNT(DISTINCT m.event_id) AS rounds, COUNT(DISTINCT m.user_id) AS users,
         COUNT(DISTINCT m.bot_id) AS bots
  FROM msgs m JOIN day_arm a USING (user_id, event_date) GROUP BY 1, 2)
SELECT event_date, variation, rounds, users, bots,
       ROUND(rounds::DOUBLE / bots, 2) AS rounds_per_bot,
       ROUND(rounds::DOUBLE / users, 2) AS rounds_per_user,
       ROUND(rounds::DOUBLE / (users * bots), 4) AS rounds_per_user_bot
FROM g
