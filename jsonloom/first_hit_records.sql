-- The first 10,000 records of topic ws.hits in (offset, partition) order.
SELECT "partition", "offset", decode(key) AS key, decode(value) AS value
FROM topic_records
WHERE topic = 'ws.hits'
QUALIFY row_number() OVER (ORDER BY "offset", "partition") <= 10000
