WITH d AS (
  SELECT topic, "partition", "offset", "timestamp", value, try(decode(value)) AS s FROM post_messages
), j AS (
  SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS js FROM d
), v AS (
  SELECT topic, "partition", "offset", "timestamp", value,
         CAST(json_extract(js, '$.id') AS BIGINT) AS post_id,
         json_extract_string(js, '$.created_at') AS created_at,
         json_extract_string(js, '$.user.screen_name') AS author,
         CAST(json_extract(js, '$.user.id') AS BIGINT) AS user_id,
         json_extract_string(js, '$.lang') AS lang,
         json_extract_string(js, '$.text') AS text,
         CAST(json_extract(js, '$.coordinates.coordinates[0]') AS DOUBLE) AS lon,
         CAST(json_extract(js, '$.coordinates.coordinates[1]') AS DOUBLE) AS lat
  FROM j
  WHERE js IS NOT NULL AND json_type(js, '$.text') = 'VARCHAR' AND json_extract(js, '$.id') IS NOT NULL
), vt AS (
  SELECT *,
         CASE WHEN regexp_matches(created_at, '^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$')
              THEN try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') END AS ts
  FROM v
), posts AS (
  SELECT post_id, created_at, ts, author, user_id, lang, text, lon, lat, arrived_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY "timestamp", topic, "partition", "offset") AS rn,
           min("timestamp") OVER (PARTITION BY post_id) AS arrived_at
    FROM vt
  ) WHERE rn = 1
)
SELECT post_id, lon, lat FROM posts
WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
