-- follow_daily: per (ingest day, arm) follows by non-test users inside the window instants.
WITH arms AS (
  SELECT DISTINCT user_id, variation_id AS variation FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'),
ev AS (
  SELECT DISTINCT event_id, user_id, CAST(ingest_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date
  FROM ui_event_log
  WHERE event_name = 'bot_follow' AND NOT starts_with(user_id, 'test')
    AND (ingest_timestamp AT TIME ZONE 'UTC') BETWEEN TIMESTAMP '$S' AND TIMESTAMP '$E'),
kept AS (
  SELECT * FROM ev
  WHERE FLOOR((epoch(TIMESTAMP '$E') - epoch(TIMESTAMP '$S')) / 86400) <= 2
     OR (event_date > DATE '$SD' AND event_date < DATE '$ED'))
SELECT kept.event_date, arms.variation, COUNT(DISTINCT kept.event_id) AS total,
       COUNT(DISTINCT kept.user_id) AS users,
       ROUND(COUNT(DISTINCT kept.event_id)::DOUBLE / COUNT(DISTINCT kept.user_id), 4) AS ratio
FROM kept JOIN arms USING (user_id)
GROUP BY kept.event_date, arms.variation
