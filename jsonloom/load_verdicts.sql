-- Verdict of every bulk-load attempt from its HTTP status and JSON body.
SELECT attempt_id, label, http_status,
       CASE WHEN http_status IS NULL THEN 'error'
              WHEN http_status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$."Status"') = 'VARCHAR'
                   AND (json_extract_string(body, '$."Status"') IN ('Success', 'Publish Timeout')
                        OR (json_extract_string(body, '$."Status"') = 'Label Already Exists'
                            AND json_type(body, '$."ExistingJobStatus"') = 'VARCHAR'
                            AND json_extract_string(body, '$."ExistingJobStatus"') = 'FINISHED'))
              THEN 'loaded' ELSE 'failed' END AS verdict
FROM load_attempts
