-- session_time_daily: per (event_date, arm) whole session minutes and users, by each user's first in-window arm.
WITH ranked AS (
  SELECT user_id, variation_id AS variation,
         ROW_NUMBER() OVER (PARTITION BY user_id
                            ORDER BY timestamp_assigned, TRY_CAST(variation_id AS BIGINT) IS NULL,
                                     TRY_CAST(variation_id AS BIGINT), variation_id) AS rk
  FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'
    AND (timestamp_assigned AT TIME ZONE 'UTC') BETWEEN TIMESTAMP '$S' AND TIMESTAMP '$E'),
first_arm AS (SELECT user_id, variation FROM ranked WHERE rk = 1),
s AS (
  SELECT DISTINCT session_id, user_id, event_date, start_time, end_time FROM app_sessions
  WHERE event_date > DATE '$SD' AND event_date < DATE '$ED'
    AND end_time IS NOT NULL AND end_time >= start_time),
m AS (
  SELECT user_id, event_date,
         SUM(CAST(FLOOR((epoch_us(end_time) - epoch_us(start_time)) / 60000000) AS BIGINT)) AS minutes
  FROM s GROUP BY 1, 2)
SELECT m.event_date, f.variation, SUM(m.minutes)::BIGINT AS minutes, COUNT(*) AS users,
       ROUND(SUM(m.minutes)::DOUBLE / COUNT(*), 2) AS minutes_per_user
FROM m JOIN first_arm f USING (user_id)
GROUP BY 1, 2
