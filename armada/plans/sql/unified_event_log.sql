-- One row per event of the six activity logs; server events as they first arrived.
WITH arrivals AS (
  SELECT *, row_number() OVER (PARTITION BY event_id, user_id ORDER BY ingest_timestamp, event_name) AS nth FROM backend_log
), events AS (
  SELECT DISTINCT 'chat_send_log' AS source, event_id::VARCHAR AS event_id, user_id, ingest_timestamp::TIMESTAMP AS event_time, event_date,
         method AS kind, bot_id, NULL::DOUBLE AS amount FROM chat_send_log
  UNION ALL
  SELECT DISTINCT 'ui_event_log', event_id::VARCHAR, user_id, ingest_timestamp::TIMESTAMP, event_date, event_name, bot_id, NULL FROM ui_event_log
  UNION ALL
  SELECT 'backend_log', event_id::VARCHAR, user_id, make_timestamp(ingest_timestamp * 1000), make_timestamp(ingest_timestamp * 1000)::DATE,
         event_name, NULL, NULL FROM arrivals WHERE nth = 1
  UNION ALL
  SELECT DISTINCT 'app_sessions', session_id, user_id, start_time::TIMESTAMP, event_date, 'session', NULL::BIGINT,
         CASE WHEN end_time >= start_time THEN datesub('minute', start_time::TIMESTAMP, end_time::TIMESTAMP) END FROM app_sessions
  UNION ALL
  SELECT DISTINCT 'purchase_log', order_id, user_id, NULL::TIMESTAMP, event_date, type, NULL::BIGINT, revenue FROM purchase_log
  UNION ALL
  SELECT DISTINCT 'ad_log', event_id::VARCHAR, user_id, event_time::TIMESTAMP, event_date, kind, NULL::BIGINT, ad_revenue FROM ad_log
)
SELECT * FROM events WHERE user_id <> ''
