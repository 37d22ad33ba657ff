-- approx_daily_active_users (exact form): distinct active users per (day, arm), users in every arm held.
WITH arms AS (
  SELECT DISTINCT user_id, variation_id AS variation FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'),
d AS (
  SELECT DISTINCT user_id, active_date FROM user_active_day
  WHERE keep_alive_flag = 1 AND user_id IS NOT NULL AND user_id <> ''
    AND active_date BETWEEN DATE '$SD' AND DATE '$ED')
SELECT d.active_date, arms.variation, COUNT(DISTINCT d.user_id) AS users
FROM d JOIN arms USING (user_id) GROUP BY 1, 2
