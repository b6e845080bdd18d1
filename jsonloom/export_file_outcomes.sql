-- Per export file: line counts by outcome (bad-line reasons, no document, document).
WITH lines AS (
  SELECT path, line_no,
         trim(CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END,
              ' ' || chr(9) || chr(10) || chr(13)) AS t
  FROM hit_lines),
judged AS (
  SELECT path,
         CASE WHEN t = '' THEN 'blank'
              WHEN NOT json_valid(t) THEN 'not_json'
              WHEN json_type(t) <> 'OBJECT' THEN 'not_object'
              WHEN json_type(t, '$."_source"') = 'OBJECT' THEN 'document'
              WHEN json_type(t, '$."_source"') = 'VARCHAR'
                   AND json_valid(json_extract_string(t, '$."_source"'))
                   AND json_type(json_extract_string(t, '$."_source"')) = 'OBJECT' THEN 'document'
              ELSE 'no_document' END AS outcome
  FROM lines)
SELECT path,
       count(*) AS lines,
       count(*) FILTER (WHERE outcome = 'blank') AS blank_lines,
       count(*) FILTER (WHERE outcome = 'not_json') AS not_json_lines,
       count(*) FILTER (WHERE outcome = 'not_object') AS not_object_lines,
       count(*) FILTER (WHERE outcome = 'no_document') AS no_document_lines,
       count(*) FILTER (WHERE outcome = 'document') AS documents
FROM judged
GROUP BY path
