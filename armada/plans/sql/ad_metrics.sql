-- ad_metrics: per arm ad revenue, exposure, impressions and eCPM of assigned users.
WITH arms AS (
  SELECT DISTINCT user_id, variation_id AS variation FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'
    AND event_date BETWEEN DATE '$SD' AND DATE '$ED'),
u AS (
  SELECT user_id, SUM(CASE WHEN kind = 'end' THEN COALESCE(ad_revenue, 0.0) ELSE 0.0 END) AS revenue,
         COUNT(CASE WHEN kind = 'impression' THEN 1 END) AS impressions
  FROM (SELECT DISTINCT * FROM ad_log) GROUP BY 1),
g AS (
  SELECT a.variation, COUNT(*) AS assigned_users, COALESCE(SUM(u.revenue), 0.0) AS revenue,
         COUNT(CASE WHEN u.impressions > 0 THEN 1 END) AS exposed_users,
         COALESCE(SUM(u.impressions), 0)::BIGINT AS impressions
  FROM arms a LEFT JOIN u USING (user_id) GROUP BY 1)
SELECT variation, assigned_users, revenue, revenue / assigned_users AS arpu, exposed_users,
       exposed_users::DOUBLE / assigned_users AS exposure_rate, impressions,
       CASE WHEN impressions = 0 THEN 0.0 ELSE 1000.0 * revenue / impressions END AS ecpm,
       CASE WHEN impressions = 0 THEN 0.0 ELSE impressions::DOUBLE / exposed_users END AS impressions_per_exposed
FROM g
