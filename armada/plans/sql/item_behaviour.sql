-- item_behaviour: per tagged bot, views, viewers, shows, chats, chatters, conversations and follows after a date.
WITH bots AS (SELECT DISTINCT bot_id FROM bot_catalog WHERE list_contains(tags, '$T')),
ui AS (
  SELECT bot_id,
         COUNT(DISTINCT CASE WHEN event_name = 'bot_view' THEN event_id END) AS clicks,
         COUNT(DISTINCT CASE WHEN event_name = 'bot_view' THEN user_id END) AS click_users,
         COUNT(DISTINCT CASE WHEN event_name = 'card_show' THEN event_id END) AS shows,
         COUNT(DISTINCT CASE WHEN event_name = 'bot_follow' THEN event_id END) AS follows
  FROM ui_event_log WHERE event_date > DATE '$A' GROUP BY 1),
ch AS (
  SELECT bot_id, COUNT(DISTINCT event_id) AS chats, COUNT(DISTINCT user_id) AS chat_users,
         COUNT(DISTINCT conversation_id) AS conversations
  FROM chat_send_log WHERE event_date > DATE '$A' GROUP BY 1),
beh AS (
  SELECT b.bot_id, COALESCE(ui.clicks, 0)::BIGINT AS clicks, COALESCE(ui.click_users, 0)::BIGINT AS click_users,
         COALESCE(ui.shows, 0)::BIGINT AS shows, COALESCE(ch.chats, 0)::BIGINT AS chats,
         COALESCE(ch.chat_users, 0)::BIGINT AS chat_users, COALESCE(ch.conversations, 0)::BIGINT AS conversations,
         COALESCE(ui.follows, 0)::BIGINT AS follows
  FROM bots b LEFT JOIN ui USING (bot_id) LEFT JOIN ch USING (bot_id))
SELECT * FROM beh
