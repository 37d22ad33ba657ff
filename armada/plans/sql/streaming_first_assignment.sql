-- streaming_first_assignment: per (experiment, user) the earliest valid assignment, ties by lowest arm.
WITH r AS (
  SELECT experiment_id, user_id, variation_id AS variation, timestamp_assigned,
         ROW_NUMBER() OVER (PARTITION BY experiment_id, user_id
                            ORDER BY timestamp_assigned, TRY_CAST(variation_id AS BIGINT) IS NULL,
                                     TRY_CAST(variation_id AS BIGINT), variation_id) AS rk
  FROM assignment_log
  WHERE variation_id IS NOT NULL AND variation_id <> 'null' AND user_id IS NOT NULL)
SELECT experiment_id, user_id, variation, timestamp_assigned FROM r WHERE rk = 1
