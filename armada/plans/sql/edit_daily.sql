-- edit_daily: per (event_date, arm) edited messages and editors; an edit counts for every arm assigned that day.
WITH day_arms AS (
  SELECT DISTINCT user_id, event_date, variation_id AS variation FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'),
ev AS (
  SELECT DISTINCT event_id, user_id, event_date FROM chat_send_log
  WHERE method = 'edit' AND event_date > DATE '$SD' AND event_date < DATE '$ED')
SELECT ev.event_date, a.variation, COUNT(DISTINCT ev.event_id) AS total, COUNT(DISTINCT ev.user_id) AS users,
       ROUND(COUNT(DISTINCT ev.event_id)::DOUBLE / COUNT(DISTINCT ev.user_id), 4) AS ratio
FROM ev JOIN day_arms a USING (user_id, event_date)
GROUP BY ev.event_date, a.variation
