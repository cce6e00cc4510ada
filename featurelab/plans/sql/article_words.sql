-- Word tokens of every article.
SELECT article_id, words FROM {{article_tokens}} t
