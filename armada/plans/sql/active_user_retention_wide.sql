-- active_user_retention_wide: per active day and arm (first in-window arm), users active again 1/3/7/15 days later.
WITH ranked AS (
  SELECT user_id, variation_id AS variation,
         ROW_NUMBER() OVER (PARTITION BY user_id
                            ORDER BY timestamp_assigned, TRY_CAST(variation_id AS BIGINT) IS NULL,
                                     TRY_CAST(variation_id AS BIGINT), variation_id) AS rk
  FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'
    AND (timestamp_assigned AT TIME ZONE 'UTC') BETWEEN TIMESTAMP '$S' AND TIMESTAMP '$E'),
arms AS (SELECT user_id, variation FROM ranked WHERE rk = 1),
active AS (
  SELECT DISTINCT user_id, active_date FROM user_active_day
  WHERE keep_alive_flag = 1 AND user_id IS NOT NULL AND user_id <> ''
    AND active_date <= DATE '$ED' + 15),
cohort AS (
  SELECT user_id, active_date AS dt FROM active WHERE CAST(active_date AS TIMESTAMP) BETWEEN TIMESTAMP '$S' AND TIMESTAMP '$E'),
flags AS (
  SELECT c.user_id, c.dt,
         MAX(CASE WHEN a.active_date = c.dt + 1 THEN 1 ELSE 0 END) AS d1,
         MAX(CASE WHEN a.active_date = c.dt + 3 THEN 1 ELSE 0 END) AS d3,
         MAX(CASE WHEN a.active_date = c.dt + 7 THEN 1 ELSE 0 END) AS d7,
         MAX(CASE WHEN a.active_date = c.dt + 15 THEN 1 ELSE 0 END) AS d15
  FROM cohort c LEFT JOIN active a ON a.user_id = c.user_id AND a.active_date > c.dt AND a.active_date <= c.dt + 15
  GROUP BY c.user_id, c.dt),
assigned AS (
  SELECT event_date AS dt, variation_id AS variation, COUNT(DISTINCT user_id) AS total_assigned
  FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'
  GROUP BY 1, 2),
counts AS (
  SELECT f.dt, arms.variation, COUNT(*) AS users, SUM(f.d1)::BIGINT AS d1, SUM(f.d3)::BIGINT AS d3,
         SUM(f.d7)::BIGINT AS d7, SUM(f.d15)::BIGINT AS d15
  FROM flags f JOIN arms USING (user_id) GROUP BY 1, 2)
SELECT c.dt, c.variation, c.users, c.d1, c.d3, c.d7, c.d15, COALESCE(s.total_assigned, 0)::BIGINT AS total_assigned
FROM counts c LEFT JOIN assigned s USING (dt, variation)
