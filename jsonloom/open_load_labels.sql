-- Labels of each run with no loaded attempt, with their latest attempt.
WITH judged AS (
  SELECT *, CASE WHEN http_status IS NULL THEN 'error'
              WHEN http_status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$."Status"') = 'VARCHAR'
                   AND (json_extract_string(body, '$."Status"') IN ('Success', 'Publish Timeout')
                        OR (json_extract_string(body, '$."Status"') = 'Label Already Exists'
                            AND json_type(body, '$."ExistingJobStatus"') = 'VARCHAR'
                            AND json_extract_string(body, '$."ExistingJobStatus"') = 'FINISHED'))
              THEN 'loaded' ELSE 'failed' END AS verdict
  FROM load_attempts),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY run_id, label ORDER BY started_at DESC, attempt_id DESC) AS rn,
         count(*) OVER (PARTITION BY run_id, label) AS attempts,
         bool_or(verdict = 'loaded') OVER (PARTITION BY run_id, label) AS done
  FROM judged)
SELECT run_id, label, path, batch_no, attempts, verdict AS last_verdict
FROM ranked
WHERE rn = 1 AND NOT done
