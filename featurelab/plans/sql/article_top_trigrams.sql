-- The 100 most frequent trigrams.
WITH c AS (SELECT g AS trigram, count(*)::BIGINT AS n FROM (SELECT unnest(ngrams) AS g FROM {{article_tokens}} t) GROUP BY g)
SELECT trigram, n, CAST(row_number() OVER (ORDER BY n DESC, trigram) AS INTEGER) AS rank
FROM c ORDER BY n DESC, trigram LIMIT 100
