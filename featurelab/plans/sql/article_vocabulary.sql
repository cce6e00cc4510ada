-- Distinct filtered tokens with document and occurrence counts.
SELECT token, count(DISTINCT article_id)::BIGINT AS n_docs, count(*)::BIGINT AS n_occurrences
FROM (SELECT article_id, unnest(filtered) AS token FROM {{article_tokens}} t)
GROUP BY token
