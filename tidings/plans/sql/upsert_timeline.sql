WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn,
         min(fetched_at) OVER (PARTITION BY id) AS first_fetched_at,
         max(fetched_at) OVER (PARTITION BY id) AS last_fetched_at,
         count(DISTINCT fetched_at) OVER (PARTITION BY id) AS fetches
  FROM timeline_posts
)
SELECT id, account, created_at, text, lang, retweet_count, favorite_count, in_reply_to_status_id,
       timezone('UTC', first_fetched_at) AS first_fetched_at, timezone('UTC', last_fetched_at) AS last_fetched_at, fetches
FROM ranked
WHERE rn = 1
