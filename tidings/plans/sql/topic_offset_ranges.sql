WITH both_topics AS (
  SELECT topic, "partition", "offset", "timestamp" FROM post_messages
  UNION ALL
  SELECT topic, "partition", "offset", "timestamp" FROM text_messages
)
SELECT topic, "partition",
       min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS messages, count(*) AS "rows",
       timezone('UTC', min("timestamp")) AS first_ts, timezone('UTC', max("timestamp")) AS last_ts
FROM both_topics
GROUP BY topic, "partition"
