WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
  FROM text_messages
), c AS (
  SELECT topic, "partition", "offset", "timestamp",
         regexp_replace(try(decode(value)), '[^\x00-\x7F]', '', 'g') AS content
  FROM m
  WHERE try(decode(value)) IS NOT NULL
), wl AS (
  SELECT word, max(list_name) AS label
  FROM word_lists
  WHERE list_name IN ('positive', 'negative') AND NOT regexp_matches(word, '^[\s\x0b\p{Z}]*$')
  GROUP BY word
), split AS (
  SELECT topic, "partition", "offset", "timestamp", string_split(content, ' ') AS toks FROM c
), tok AS (
  SELECT topic, "partition", "offset", "timestamp",
         unnest(toks) AS token, generate_subscripts(toks, 1) - 1 AS position
  FROM split
), labelled AS (
  SELECT tok.*, coalesce(wl.label, 'neutral') AS label
  FROM tok LEFT JOIN wl ON lower(tok.token) = wl.word
)
, labels AS (SELECT * FROM (VALUES ('positive'), ('negative')) t(label))
SELECT labels.label, count(labelled.token) AS batch_total
FROM labels LEFT JOIN labelled ON labelled.label = labels.label
GROUP BY labels.label
