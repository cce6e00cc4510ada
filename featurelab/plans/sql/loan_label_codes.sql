-- Codes of the low-cardinality columns fitted on distinct train rows, applied to both splits.
WITH low AS (SELECT feature FROM {{loan_low_cardinality}} l),
tr AS (SELECT DISTINCT * FROM applications_train),
te AS (SELECT DISTINCT * FROM applications_test),
tr_long AS (
  SELECT * FROM (SELECT * FROM tr) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (APPLICATION_ID))))
),
te_long AS (
  SELECT * FROM (SELECT * FROM te) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (APPLICATION_ID))))
),
counts AS (
  SELECT feature, value, count(*) AS c FROM tr_long WHERE value IS NOT NULL AND feature IN (SELECT feature FROM low)
  GROUP BY feature, value
),
codes AS (
  SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY c DESC, value) - 1 AS code,
         count(*) OVER (PARTITION BY feature) AS n_codes
  FROM counts
),
ncodes AS (
  SELECT l.feature, coalesce(max(c.n_codes), 0) AS n_codes FROM low l LEFT JOIN codes c USING (feature) GROUP BY l.feature
),
rows_ AS (
  SELECT 'train' AS split, APPLICATION_ID, feature, value FROM tr_long WHERE feature IN (SELECT feature FROM low)
  UNION ALL
  SELECT 'test', APPLICATION_ID, feature, value FROM te_long WHERE feature IN (SELECT feature FROM low)
)
SELECT r.split, r.APPLICATION_ID, r.feature, r.value, CAST(coalesce(c.code, n.n_codes) AS INTEGER) AS code
FROM rows_ r JOIN ncodes n USING (feature) LEFT JOIN codes c ON c.feature = r.feature AND c.value = r.value
