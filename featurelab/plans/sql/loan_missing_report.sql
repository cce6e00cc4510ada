-- Missing values per application column: NULL, '' or NaN text; the id is never missing.
WITH d AS (SELECT DISTINCT * FROM applications_train),
n AS (SELECT count(*) AS n FROM d),
long AS (
  SELECT * FROM (SELECT * EXCLUDE (APPLICATION_ID) FROM d) UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*)))
),
counts AS (
  SELECT feature, count(*) FILTER (WHERE v IS NULL OR v = '' OR lower(trim(v)) = 'nan') AS n_missing
  FROM long GROUP BY feature
  UNION ALL SELECT 'APPLICATION_ID', 0
),
rep AS (
  SELECT feature, n_missing::BIGINT AS n_missing,
         CASE WHEN n > 0 THEN (100 * n_missing // n)::BIGINT END AS pct_missing
  FROM counts, n
)
SELECT feature, n_missing, pct_missing,
       CAST(row_number() OVER (ORDER BY pct_missing DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM rep
