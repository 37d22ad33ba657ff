-- conversations_daily: per (event_date, arm) distinct conversation_id, distinct users and their ratio; users count for every arm they ever held.
WITH arms AS (
  SELECT DISTINCT user_id, variation_id AS variation FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'),
ev AS (
  SELECT DISTINCT conversation_id AS k, user_id, event_date FROM chat_send_log
  WHERE conversation_id IS NOT NULL AND event_date > DATE '$SD' AND event_date < DATE '$ED' AND (ingest_timestamp AT TIME ZONE 'UTC') BETWEEN TIMESTAMP '$S' AND TIMESTAMP '$E')
SELECT ev.event_date, arms.variation, COUNT(DISTINCT ev.k) AS total, COUNT(DISTINCT ev.user_id) AS users,
       ROUND(COUNT(DISTINCT ev.k)::DOUBLE / COUNT(DISTINCT ev.user_id), 4) AS ratio
FROM ev JOIN arms USING (user_id)
GROUP BY ev.event_date, arms.variation
