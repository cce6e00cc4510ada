-- Missing values of every training image column (NULL or NaN), worst first.
WITH d AS (SELECT DISTINCT * FROM digits_train),
n AS (SELECT count(*) AS n FROM d),
l AS (SELECT * FROM (SELECT * EXCLUDE (image_id) FROM d) UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*)))),
c AS (
  SELECT feature, count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS n_missing FROM l GROUP BY feature
  UNION ALL SELECT 'image_id', count(*) FILTER (WHERE image_id IS NULL) FROM d
),
r AS (SELECT feature, n_missing::BIGINT AS n_missing, CASE WHEN n > 0 THEN (100 * n_missing // n)::BIGINT END AS pct_missing FROM c, n)
SELECT feature, n_missing, pct_missing,
       CAST(row_number() OVER (ORDER BY pct_missing DESC NULLS LAST, n_missing DESC, feature) AS INTEGER) AS rank
FROM r
