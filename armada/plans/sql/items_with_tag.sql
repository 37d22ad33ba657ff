-- items_with_tag: bots whose tag list holds the tag exactly.
SELECT bot_id, title FROM bot_catalog WHERE list_contains(tags, '$T')
