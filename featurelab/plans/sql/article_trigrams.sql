-- Word trigrams of the filtered tokens.
SELECT article_id, ngrams FROM {{article_tokens}} t
