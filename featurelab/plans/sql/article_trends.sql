-- The 20 terms per month whose share of articles rose most against the month before.
WITH months AS (
  SELECT date_trunc('month', published)::DATE AS month, count(*) AS n FROM {{article_table}} a WHERE published IS NOT NULL GROUP BY 1
),
held AS (
  SELECT date_trunc('month', published)::DATE AS month, term, count(DISTINCT article_id) AS n_docs
  FROM {{article_terms}} t WHERE published IS NOT NULL GROUP BY ALL
),
both_months AS (
  SELECT h.month, h.term, h.n_docs, coalesce(b.n_docs, 0) AS n_before, now.n AS n, past.n AS m
  FROM held h
  JOIN months now ON now.month = h.month
  JOIN months past ON past.month = (h.month - INTERVAL 1 MONTH)::DATE
  LEFT JOIN held b ON b.term = h.term AND b.month = past.month
),
shares AS (SELECT *, (n_docs + n_before) / (n + m) AS p FROM both_months),
scored AS (
  SELECT *, round((n_docs / n - n_before / m) / nullif(sqrt(p * (1 - p) * (1 / n + 1 / m)), 0), 6) AS score FROM shares
)
SELECT month, rank, term, n_docs, n_before, score FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY score DESC, term)::INT AS rank FROM scored WHERE score > 0
) WHERE rank <= 20
