-- retention_curve: per arm (null = unassigned) and day 1..16, new users back with a mobile backend event that day.
WITH cohort AS (
  SELECT DISTINCT user_id, first_visit_date AS fvd FROM user_first_visit
  WHERE first_visit_date BETWEEN DATE '$SD' AND DATE '$ED' AND user_id IS NOT NULL AND user_id <> ''),
arms AS (
  SELECT DISTINCT user_id, variation_id AS variation FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'
    AND (timestamp_assigned AT TIME ZONE 'UTC') BETWEEN TIMESTAMP '$SD 12:00:00' AND TIMESTAMP '$ED 12:00:00'),
ca AS (SELECT c.user_id, a.variation FROM cohort c LEFT JOIN arms a USING (user_id)),
visits AS (
  SELECT DISTINCT user_id, CAST(make_timestamp(ingest_timestamp * 1000) AS DATE) AS day FROM backend_log
  WHERE event_name = '$Q' AND device_type = 'MOBILE'),
returns AS (
  SELECT DISTINCT c.user_id, (v.day - c.fvd) AS n FROM cohort c JOIN visits v USING (user_id)
  WHERE v.day <= DATE '$ED' AND v.day - c.fvd BETWEEN 1 AND 16),
sizes AS (SELECT variation, COUNT(*) AS users FROM ca GROUP BY 1),
ret AS (SELECT ca.variation, r.n AS day, COUNT(*) AS retained FROM ca JOIN returns r USING (user_id) GROUP BY 1, 2)
SELECT s.variation, d.day::INT AS day, s.users, COALESCE(r.retained, 0)::BIGINT AS retained
FROM sizes s CROSS JOIN (SELECT range AS day FROM range(1, 17)) d
LEFT JOIN ret r ON r.variation IS NOT DISTINCT FROM s.variation AND r.day = d.day
