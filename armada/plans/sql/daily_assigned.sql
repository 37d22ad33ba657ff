-- daily_assigned: distinct users per (UTC day of assignment, arm), any time.
SELECT CAST(timestamp_assigned AT TIME ZONE 'UTC' AS DATE) AS dt, variation_id AS variation,
       COUNT(DISTINCT user_id) AS users
FROM assignment_log
WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'
GROUP BY 1, 2
