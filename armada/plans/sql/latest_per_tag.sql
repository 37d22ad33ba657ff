-- latest_per_tag: per tag, the document whose last phase started latest.
WITH d AS (
  SELECT id, name, tags, CASE WHEN len(phases) > 0 THEN phases[len(phases)] END AS lp FROM experiment_docs),
t AS (
  SELECT DISTINCT unnest(tags) AS tag, id, name,
         date_trunc('second', TRY_CAST(trim(lp.dateStarted) AS TIMESTAMPTZ)) AS st,
         date_trunc('second', TRY_CAST(trim(lp.dateEnded) AS TIMESTAMPTZ)) AS en,
         lp IS NOT NULL AND lp.dateEnded IS NULL AS open
  FROM d),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY tag ORDER BY st DESC NULLS LAST, id) AS rk FROM t)
SELECT tag, id AS experiment_id, name AS experiment_name, st AS last_phase_start FROM r WHERE rk = 1
