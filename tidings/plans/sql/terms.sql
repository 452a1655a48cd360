WITH docs AS (
  SELECT id AS post_id, arg_min(text, fetched_at) AS text FROM timeline_posts GROUP BY id
), toks AS (
  SELECT post_id, unnest(regexp_extract_all(lower(coalesce(text, '')), '([\p{L}\p{N}_]{2,})', 1)) AS term FROM docs
), tc AS (
  SELECT post_id, term, count(*) AS tf
  FROM toks
  WHERE term NOT IN (SELECT word FROM stop_words)
  GROUP BY post_id, term
), vocab AS (
  SELECT term, count(*) AS df,
         ln((1.0 + (SELECT count(*) FROM docs)) / (1.0 + count(*))) + 1.0 AS idf
  FROM tc GROUP BY term
)
SELECT post_id, term, tf FROM tc
