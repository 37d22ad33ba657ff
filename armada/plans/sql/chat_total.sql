-- chat_total: per arm distinct event_id, distinct users and their ratio over the window; users count for every arm they ever held.
WITH arms AS (
  SELECT DISTINCT user_id, variation_id AS variation FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'),
ev AS (
  SELECT DISTINCT event_id AS k, user_id FROM backend_log
  WHERE event_name = 'chat' AND (to_timestamp(FLOOR(ingest_timestamp / 1000)) AT TIME ZONE 'UTC') BETWEEN TIMESTAMP '$S' AND TIMESTAMP '$E')
SELECT arms.variation, COUNT(DISTINCT ev.k) AS total, COUNT(DISTINCT ev.user_id) AS users,
       ROUND(COUNT(DISTINCT ev.k)::DOUBLE / COUNT(DISTINCT ev.user_id), 4) AS ratio
FROM ev JOIN arms USING (user_id)
GROUP BY arms.variation
