-- Every record of topic ws.hits with key and value decoded as UTF-8.
SELECT "partition", "offset", decode(key) AS key, decode(value) AS value, "timestamp"
FROM topic_records
WHERE topic = 'ws.hits'
