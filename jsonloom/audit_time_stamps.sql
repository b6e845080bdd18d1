-- create_time and update_time stamped on every document at the replay instant.
WITH lines AS (
  SELECT path, line_no,
         trim(CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END,
              ' ' || chr(9) || chr(10) || chr(13)) AS t
  FROM hit_lines),
good AS (
  SELECT * FROM lines WHERE t <> '' AND json_valid(t) AND json_type(t) = 'OBJECT'),
docs AS (
  SELECT path, line_no,
         CASE json_type(t, '$."_source"')
              WHEN 'OBJECT' THEN json_extract(t, '$."_source"')::VARCHAR
              WHEN 'VARCHAR' THEN
                CASE WHEN json_valid(json_extract_string(t, '$."_source"'))
                          AND json_type(json_extract_string(t, '$."_source"')) = 'OBJECT'
                     THEN json_extract_string(t, '$."_source"') END
         END AS doc
  FROM good)
SELECT path, line_no, '2024-06-26 20:41:00' AS create_time, '2024-06-26 20:41:00' AS update_time
FROM docs
WHERE doc IS NOT NULL
