-- user_country: per user the greatest non-empty country in backend geo JSON.
SELECT user_id, MAX(c) AS country FROM (
  SELECT user_id, json_extract_string(geo, '$$.country') AS c FROM backend_log
  WHERE user_id IS NOT NULL AND user_id <> '')
WHERE c IS NOT NULL AND c <> ''
GROUP BY user_id
