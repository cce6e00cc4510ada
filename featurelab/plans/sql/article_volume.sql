-- Text volume per publication.
WITH t AS (SELECT * FROM {{article_tokens}} x),
d AS (SELECT publication, count(DISTINCT tok) AS n_distinct FROM (SELECT publication, unnest(filtered) AS tok FROM t) GROUP BY publication)
SELECT t.publication, count(*)::BIGINT AS n_articles, sum(len(words))::BIGINT AS n_words,
       sum(len(filtered))::BIGINT AS n_filtered, coalesce(max(d.n_distinct), 0)::BIGINT AS n_distinct
FROM t LEFT JOIN d USING (publication)
GROUP BY t.publication
