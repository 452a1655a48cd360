WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
  FROM text_messages
)
SELECT topic, "partition", "offset",
       try(decode(value)) IS NOT NULL AS valid,
       try(decode(value)) AS text,
       regexp_replace(try(decode(value)), '[^\x00-\x7F]', '', 'g') AS ascii_text
FROM m
