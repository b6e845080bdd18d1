-- Per partition of ws.hits: last offset among the first 10,000 records + 1.
WITH firsts AS (
  SELECT topic, "partition", "offset"
  FROM topic_records
  WHERE topic = 'ws.hits'
  QUALIFY row_number() OVER (ORDER BY "offset", "partition") <= 10000)
SELECT topic, "partition", max("offset") + 1 AS next_offset
FROM firsts
GROUP BY topic, "partition"
