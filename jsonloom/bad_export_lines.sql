-- Export lines that are not exactly one JSON object, with the reason.
WITH lines AS (
  SELECT path, line_no, value,
         trim(CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END,
              ' ' || chr(9) || chr(10) || chr(13)) AS t
  FROM hit_lines)
SELECT path, line_no, value,
       CASE WHEN t = '' THEN 'blank' WHEN NOT json_valid(t) THEN 'not_json' ELSE 'not_object' END AS reason
FROM lines
WHERE t = '' OR NOT json_valid(t) OR json_type(t) <> 'OBJECT'
