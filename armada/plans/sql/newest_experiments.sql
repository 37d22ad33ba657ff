-- newest_experiments: the three most recently created documents, unparsable creation times last.
WITH d AS (
  SELECT id, name, TRY_CAST(trim(dateCreated) AS TIMESTAMPTZ) AS date_created
  FROM experiment_docs)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY date_created DESC NULLS LAST, id) AS INTEGER) AS rank,
       id AS experiment_id, name AS experiment_name, date_created
FROM d ORDER BY rank LIMIT 3
