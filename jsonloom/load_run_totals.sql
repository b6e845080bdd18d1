-- Per load run: attempts, labels done and open, transport errors, redirects, time span.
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
per_label AS (
  SELECT run_id, label, bool_or(verdict = 'loaded') AS done
  FROM judged GROUP BY run_id, label)
SELECT j.run_id,
       count(*) AS attempts,
       (SELECT count(*) FROM per_label p WHERE p.run_id = j.run_id) AS labels,
       (SELECT count(*) FROM per_label p WHERE p.run_id = j.run_id AND p.done) AS done_labels,
       (SELECT count(*) FROM per_label p WHERE p.run_id = j.run_id AND NOT p.done) AS open_labels,
       count(*) FILTER (WHERE verdict = 'error') AS error_attempts,
       count(*) FILTER (WHERE http_status = 307) AS redirects,
       min(started_at) AS first_started,
       max(finished_at) AS last_finished
FROM judged j
GROUP BY j.run_id
