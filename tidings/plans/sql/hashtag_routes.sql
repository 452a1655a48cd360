SELECT hashtag,
       '#' || hashtag AS track,
       'twitter_stream_' || hashtag AS topic,
       'tweet_es_' || lower(hashtag) || '_index' AS index_name
FROM tracked_hashtags
