WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value, try(decode(value)) AS s
  FROM post_messages
)
SELECT topic, "partition", "offset",
       CASE WHEN s IS NULL THEN 'invalid_utf8'
            WHEN NOT json_valid(s) OR json_type(s) <> 'OBJECT' THEN 'malformed_json'
            ELSE 'no_text' END AS reason,
       value
FROM m
WHERE s IS NULL OR NOT json_valid(s) OR json_type(s) <> 'OBJECT'
   OR coalesce(json_type(s, '$.text'), 'NULL') <> 'VARCHAR'
