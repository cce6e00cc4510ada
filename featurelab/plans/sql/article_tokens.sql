-- Latest crawl of every article with words, filtered tokens and trigrams.
WITH latest AS (
  SELECT article_id, publication, content FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY crawled_at DESC) AS rk FROM articles
  ) WHERE rk = 1
),
w AS (
  SELECT article_id, publication,
         CASE WHEN content IS NULL THEN []::VARCHAR[]
              WHEN content <> '' AND regexp_replace(lower(content), '[ \t\n\v\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(lower(content), '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]')
         END AS words
  FROM latest
),
f AS (
  SELECT *, list_filter(words, lambda t: NOT list_contains({{=STOP_WORDS}}, t)) AS filtered FROM w
)
SELECT article_id, publication, words, filtered,
       [array_to_string(filtered[i:i + 2], ' ') FOR i IN range(1, len(filtered) - 1)] AS ngrams
FROM f
