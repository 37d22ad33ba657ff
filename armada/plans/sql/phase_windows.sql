-- phase_windows: each document's first phase whose start and end both parse, as a window.
WITH d AS (
  SELECT id, name,
         list_filter(phases, lambda p: TRY_CAST(trim(p.dateStarted) AS TIMESTAMPTZ) IS NOT NULL
                                      AND TRY_CAST(trim(p.dateEnded) AS TIMESTAMPTZ) IS NOT NULL) AS closed
  FROM experiment_docs),
w AS (
  SELECT id, name, date_trunc('second', TRY_CAST(trim(closed[1].dateStarted) AS TIMESTAMPTZ)) AS start_time,
         date_trunc('second', TRY_CAST(trim(closed[1].dateEnded) AS TIMESTAMPTZ)) AS end_time
  FROM d WHERE len(closed) > 0)
SELECT id AS experiment_id, name AS experiment_name, start_time, end_time,
       CAST(trunc((epoch(end_time) - epoch(start_time)) / 86400) AS INTEGER) + 1 AS days,
       regexp_full_match(id, '[a-zA-Z0-9_-]{1,64}') AS valid_id
FROM w WHERE trunc((epoch(end_time) - epoch(start_time)) / 86400) + 1 >= 1
