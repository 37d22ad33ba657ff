-- dwell_time: per arm dwell minutes between a user's page views (gaps over 1800 s count 0) and per-user means.
WITH arms AS (
  SELECT DISTINCT user_id, variation_id AS variation FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'),
v AS (
  SELECT DISTINCT event_id, user_id, ingest_timestamp, event_date, page_name FROM ui_event_log
  WHERE event_name = 'page_view' AND CAST(event_date AS TIMESTAMP) BETWEEN TIMESTAMP '$S' AND TIMESTAMP '$E'),
g AS (
  SELECT user_id, event_date, page_name,
         (epoch_us(ingest_timestamp) - epoch_us(LAG(ingest_timestamp) OVER (PARTITION BY user_id ORDER BY ingest_timestamp, event_id))) / 1e6 AS gap
  FROM v),
u AS (
  SELECT user_id, SUM(CASE WHEN gap IS NULL OR gap > 1800 THEN 0 ELSE gap END) / 60.0 AS minutes,
         COUNT(DISTINCT event_date) AS days, COUNT(DISTINCT page_name) AS pages
  FROM g GROUP BY user_id)
SELECT arms.variation, SUM(u.minutes) AS minutes, COUNT(*) AS users, SUM(u.minutes) / COUNT(*) AS minutes_per_user,
       AVG(CASE WHEN u.days > 0 THEN u.minutes / u.days END) AS mean_minutes_per_day,
       AVG(CASE WHEN u.pages > 0 THEN u.minutes / u.pages END) AS mean_minutes_per_page
FROM u JOIN arms USING (user_id)
GROUP BY arms.variation
