SELECT word, max(list_name) AS label
FROM word_lists
WHERE list_name IN ('positive', 'negative')
  AND NOT regexp_matches(word, '^[\s\x0b\p{Z}]*$')
GROUP BY word
