WITH targets AS (
  SELECT DISTINCT lower(regexp_replace(trim(account), '^@', '')) AS target FROM target_accounts
), rows AS (
  SELECT lower(regexp_replace(trim(t.account), '^@', '')) AS target, t.*
  FROM timeline_posts t
), posts AS (
  SELECT r.target, r.id AS post_id,
         arg_min(r.account, r.fetched_at) AS account,
         arg_min(r.created_at, r.fetched_at) AS created_at,
         arg_min(r.text, r.fetched_at) AS text
  FROM rows r JOIN targets USING (target)
  GROUP BY r.target, r.id
), parsed AS (
  SELECT *,
         CASE WHEN regexp_matches(created_at, '^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$')
              THEN try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') END AS ts
  FROM posts
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY target ORDER BY ts DESC NULLS LAST, post_id DESC) AS posts_ago
  FROM parsed
)
SELECT account, post_id, created_at, text, CAST(posts_ago AS INTEGER) AS posts_ago
FROM ranked
WHERE posts_ago <= 100
