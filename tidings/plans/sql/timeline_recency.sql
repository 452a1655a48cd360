WITH pairs AS (
  SELECT DISTINCT account, id, created_at FROM timeline_posts
), parsed AS (
  SELECT account, id AS post_id,
         CASE WHEN regexp_matches(created_at, '^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$')
              THEN try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') END AS ts
  FROM pairs
)
SELECT account, post_id,
       CAST(row_number() OVER (PARTITION BY account ORDER BY ts DESC NULLS LAST, post_id DESC) AS INTEGER) AS posts_ago,
       count(*) OVER (PARTITION BY account) AS posts
FROM parsed
