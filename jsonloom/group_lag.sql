-- Per consumer group and topic partition: resume position, log end, lag, pending records.
WITH bounds AS (
  SELECT topic, "partition", min("offset") AS log_start, max("offset") + 1 AS log_end
  FROM topic_records GROUP BY topic, "partition"),
groups AS (SELECT DISTINCT group_id FROM group_offsets),
latest AS (
  SELECT group_id, topic, "partition", committed_offset
  FROM group_offsets
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                             ORDER BY committed_at DESC, committed_offset DESC) = 1),
grid AS (
  SELECT g.group_id, b.topic, b."partition", b.log_start, b.log_end, l.committed_offset
  FROM bounds b CROSS JOIN groups g
  LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = b.topic AND l."partition" = b."partition"),
positioned AS (
  SELECT group_id, topic, "partition", committed_offset IS NOT NULL AS has_commit,
         CASE WHEN committed_offset BETWEEN log_start AND log_end THEN committed_offset ELSE log_start END AS position,
         log_end AS end_offset
  FROM grid)
SELECT p.group_id, p.topic, p."partition", p.has_commit, p.position, p.end_offset,
       p.end_offset - p.position AS lag,
       (SELECT count(*) FROM topic_records r
        WHERE r.topic = p.topic AND r."partition" = p."partition" AND r."offset" >= p.position) AS pending
FROM positioned p
