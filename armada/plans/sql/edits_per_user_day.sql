-- edits_per_user_day: daily edits and editors per arm summed over the window's days.
WITH arms AS (
  SELECT DISTINCT user_id, variation_id AS variation FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'),
ev AS (
  SELECT DISTINCT event_id, user_id, event_date FROM chat_send_log
  WHERE method = 'edit' AND event_date BETWEEN DATE '$SD' AND DATE '$ED'),
daily AS (
  SELECT ev.event_date, arms.variation, COUNT(DISTINCT ev.event_id) AS edits, COUNT(DISTINCT ev.user_id) AS editors
  FROM ev JOIN arms USING (user_id) GROUP BY 1, 2)
SELECT variation, SUM(edits)::BIGINT AS edits, SUM(editors)::BIGINT AS editor_days,
       ROUND(SUM(edits)::DOUBLE / SUM(editors), 4) AS ratio
FROM daily GROUP BY variation
