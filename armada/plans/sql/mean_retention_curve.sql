-- mean_retention_curve: unweighted mean new-user retention rate over cohort days, with the control's mean.
WITH arms AS (
  SELECT DISTINCT user_id, variation_id AS variation FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'
    AND (timestamp_assigned AT TIME ZONE 'UTC') BETWEEN TIMESTAMP '$S' AND TIMESTAMP '$E'),
cohort AS (
  SELECT DISTINCT user_id, first_visit_date AS dt FROM user_first_visit
  WHERE first_visit_date BETWEEN DATE '$SD' AND DATE '$ED' AND user_id IS NOT NULL AND user_id <> ''),
active AS (
  SELECT DISTINCT user_id, active_date FROM user_active_day
  WHERE keep_alive_flag = 1 AND user_id IS NOT NULL AND user_id <> ''
    AND CAST(active_date AS TIMESTAMP) BETWEEN TIMESTAMP '$S' AND TIMESTAMP '$E'),
flags AS (
  SELECT c.user_id, c.dt,
         MAX(CASE WHEN a.active_date = c.dt + 1 THEN 1 ELSE 0 END) AS d1,
         MAX(CASE WHEN a.active_date = c.dt + 3 THEN 1 ELSE 0 END) AS d3,
         MAX(CASE WHEN a.active_date = c.dt + 7 THEN 1 ELSE 0 END) AS d7,
         MAX(CASE WHEN a.active_date = c.dt + 15 THEN 1 ELSE 0 END) AS d15
  FROM cohort c LEFT JOIN active a ON a.user_id = c.user_id
  GROUP BY c.user_id, c.dt),
assigned AS (
  SELECT event_date AS dt, variation_id AS variation, COUNT(DISTINCT user_id) AS total_assigned
  FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'
  GROUP BY 1, 2),
counts AS (
  SELECT f.dt, arms.variation, COUNT(*) AS users, SUM(f.d1)::BIGINT AS d1, SUM(f.d3)::BIGINT AS d3,
         SUM(f.d7)::BIGINT AS d7, SUM(f.d15)::BIGINT AS d15
  FROM flags f JOIN arms USING (user_id) GROUP BY 1, 2),
wide AS (
  SELECT c.dt, c.variation, c.users, c.d1, c.d3, c.d7, c.d15,
         COALESCE(s.total_assigned, 0)::BIGINT AS total_assigned
  FROM counts c LEFT JOIN assigned s USING (dt, variation)),
long AS (
  SELECT dt, variation, 1 AS day, users, d1 AS retained FROM wide UNION ALL
  SELECT dt, variation, 3, users, d3 FROM wide UNION ALL
  SELECT dt, variation, 7, users, d7 FROM wide UNION ALL
  SELECT dt, variation, 15, users, d15 FROM wide),
rates AS (
  SELECT dt, variation, day, users, retained, retained::DOUBLE / users AS rate FROM long WHERE users > 0),
means AS (SELECT variation, day, AVG(rate) AS mean_rate FROM rates GROUP BY 1, 2)
SELECT m.variation, m.day::INT AS day, m.mean_rate, c.mean_rate AS control_mean
FROM means m LEFT JOIN means c ON c.day = m.day AND c.variation = '$C'
