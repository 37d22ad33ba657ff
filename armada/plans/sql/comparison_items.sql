-- comparison_items: bots with some other tag, without the given tag.
SELECT bot_id, title FROM bot_catalog
WHERE len(list_filter(tags, lambda t: t <> '$T')) > 0 AND NOT COALESCE(list_contains(tags, '$T'), FALSE)
