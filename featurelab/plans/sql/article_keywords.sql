-- The ten terms per article with the highest tf-idf score.
WITH uses AS (SELECT article_id, term, count(*) AS n FROM {{article_terms}} t GROUP BY ALL),
spread AS (SELECT term, count(*) AS n_docs FROM uses GROUP BY term),
total AS (SELECT count(DISTINCT article_id) AS documents FROM articles),
scored AS (
  SELECT article_id, term, n, n_docs, round(n * ln((documents + 1) / (n_docs + 1)), 6) AS score
  FROM uses JOIN spread USING (term), total
)
SELECT article_id, rank, term, n, n_docs, score FROM (
  SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY score DESC, term)::INT AS rank FROM scored WHERE score > 0
) WHERE rank <= 10
