-- chat_start_rate_daily: per (event_date, arm) distinct bots at the first step and those the same user reached at the second step that day.
WITH ranked AS (
  SELECT user_id, event_date, variation_id AS variation,
         ROW_NUMBER() OVER (PARTITION BY user_id, event_date
                            ORDER BY TRY_CAST(variation_id AS BIGINT) IS NULL, TRY_CAST(variation_id AS BIGINT), variation_id) AS rk
  FROM assignment_log
  WHERE experiment_id = '$X' AND variation_id IS NOT NULL AND variation_id <> 'null'),
day_arm AS (SELECT user_id, event_date, variation FROM ranked WHERE rk = 1),
a AS (SELECT DISTINCT user_id, bot_id, event_date FROM ui_event_log WHERE event_name = 'bot_view' AND bot_id IS NOT NULL AND event_date > DATE '$SD' AND event_date < DATE '$ED'),
b AS (SELECT DISTINCT user_id, bot_id, event_date, TRUE AS seen FROM chat_send_log WHERE bot_id IS NOT NULL AND event_date > DATE '$SD' AND event_date < DATE '$ED'),
j AS (
  SELECT a.event_date, d.variation, a.bot_id, COALESCE(b.seen, FALSE) AS hit
  FROM a LEFT JOIN b USING (user_id, bot_id, event_date) JOIN day_arm d USING (user_id, event_date))
SELECT event_date, variation, COUNT(DISTINCT bot_id) AS viewed,
       COUNT(DISTINCT CASE WHEN hit THEN bot_id END) AS chatted,
       ROUND(COUNT(DISTINCT CASE WHEN hit THEN bot_id END)::DOUBLE / COUNT(DISTINCT bot_id), 4) AS rate
FROM j GROUP BY 1, 2
