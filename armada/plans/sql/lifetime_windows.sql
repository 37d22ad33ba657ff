-- lifetime_windows: creation to last update per document, with whole days plus one.
WITH d AS (
  SELECT id, date_trunc('second', TRY_CAST(trim(dateCreated) AS TIMESTAMPTZ)) AS start_time,
         date_trunc('second', TRY_CAST(trim(dateUpdated) AS TIMESTAMPTZ)) AS end_time
  FROM experiment_docs)
SELECT id AS experiment_id, start_time, end_time,
       CAST(trunc((epoch(end_time) - epoch(start_time)) / 86400) AS INTEGER) + 1 AS days
FROM d WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time
