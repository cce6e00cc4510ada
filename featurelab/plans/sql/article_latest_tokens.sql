-- Latest crawl of every article with its filtered tokens and trigrams.
WITH latest AS (
  SELECT article_id, crawled_at FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY crawled_at DESC) AS rk FROM articles
  ) WHERE rk = 1
)
SELECT l.article_id, l.crawled_at, t.filtered, t.ngrams FROM latest l JOIN {{article_tokens}} t USING (article_id)
