-- Hit envelope of every export line that is exactly one JSON object
-- (one leading U+FEFF and JSON white space around it ignored).
WITH lines AS (
  SELECT path, line_no,
         trim(CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END,
              ' ' || chr(9) || chr(10) || chr(13)) AS t
  FROM hit_lines),
good AS (
  SELECT * FROM lines WHERE t <> '' AND json_valid(t) AND json_type(t) = 'OBJECT')
SELECT path, line_no,
       CASE WHEN json_type(t, '$."_index"') = 'VARCHAR' THEN json_extract_string(t, '$."_index"') END AS _index,
       CASE WHEN json_type(t, '$."_type"') = 'VARCHAR' THEN json_extract_string(t, '$."_type"') END AS _type,
       CASE WHEN json_type(t, '$."_id"') = 'VARCHAR' THEN json_extract_string(t, '$."_id"') END AS _id,
       CASE WHEN json_type(t, '$."_score"') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
            THEN CAST(json_extract(t, '$."_score"') AS DOUBLE) END AS _score,
       CASE json_type(t, '$."_source"')
            WHEN 'OBJECT' THEN 'object' WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
            ELSE CASE WHEN json_type(t, '$."_source"') IS NULL THEN 'missing' ELSE 'other' END
       END AS source_kind
FROM good
