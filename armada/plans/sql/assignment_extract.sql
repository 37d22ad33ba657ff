-- assignment_extract: distinct assignment records between two dates with row and user totals.
WITH r AS (
  SELECT DISTINCT user_id, variation_id, timestamp_assigned, event_date FROM assignment_log
  WHERE experiment_id = '$X' AND event_date BETWEEN DATE '$SD' AND DATE '$ED')
SELECT r.*, (SELECT COUNT(*) FROM r) AS rows_total, (SELECT COUNT(DISTINCT user_id) FROM r) AS users_total
FROM r
