-- Word tokens without stop words.
SELECT article_id, filtered FROM {{article_tokens}} t
