-- eligible_experiments: latest document per tag whose last phase started 2+ days before as_of and spans at most 90 days.
WITH d AS (
  SELECT id, name, tags, CASE WHEN len(phases) > 0 THEN phases[len(phases)] END AS lp FROM experiment_docs),
t AS (
  SELECT DISTINCT unnest(tags) AS tag, id, name,
         date_trunc('second', TRY_CAST(trim(lp.dateStarted) AS TIMESTAMPTZ)) AS st,
         date_trunc('second', TRY_CAST(trim(lp.dateEnded) AS TIMESTAMPTZ)) AS en,
         lp IS NOT NULL AND lp.dateEnded IS NULL AS open
  FROM d),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY tag ORDER BY st DESC NULLS LAST, id) AS rk FROM t),
e AS (
  SELECT tag, id, name, st, CASE WHEN open THEN TIMESTAMPTZ '$AS+00' ELSE en END AS en FROM r WHERE rk = 1)
SELECT tag, id AS experiment_id, name AS experiment_name, st AS phase_start_time, en AS phase_end_time,
       CAST(trunc((epoch(en) - epoch(st)) / 86400) AS INTEGER) AS days
FROM e
WHERE st IS NOT NULL AND trunc((epoch(TIMESTAMPTZ '$AS+00') - epoch(st)) / 86400) >= 2
  AND trunc((epoch(en) - epoch(st)) / 86400) <= 90
