-- Records of ws.hits at or after the resume position of group ws-ingest.
WITH bounds AS (
  SELECT topic, "partition", min("offset") AS log_start, max("offset") + 1 AS log_end
  FROM topic_records WHERE topic = 'ws.hits' GROUP BY topic, "partition"),
latest AS (
  SELECT topic, "partition", committed_offset
  FROM group_offsets
  WHERE group_id = 'ws-ingest'
  QUALIFY row_number() OVER (PARTITION BY topic, "partition"
                             ORDER BY committed_at DESC, committed_offset DESC) = 1),
starts AS (
  SELECT b.topic, b."partition",
         CASE WHEN l.committed_offset BETWEEN b.log_start AND b.log_end THEN l.committed_offset
              ELSE b.log_start END AS start_offset
  FROM bounds b LEFT JOIN latest l ON l.topic = b.topic AND l."partition" = b."partition")
SELECT r."partition", r."offset", decode(r.value) AS value
FROM topic_records r JOIN starts s ON s.topic = r.topic AND s."partition" = r."partition"
WHERE r."offset" >= s.start_offset
