-- first_exposure: per (user, arm) the earliest assignment date whose midnight lies in the window.
SELECT user_id, variation_id AS variation, MIN(event_date) AS first_date
FROM assignment_log
WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'
  AND CAST(event_date AS TIMESTAMP) BETWEEN TIMESTAMP '$S' AND TIMESTAMP '$E'
GROUP BY 1, 2
