-- Exact distinct values per application column, NULL counted as a value.
WITH long AS (
  SELECT * FROM (SELECT * REPLACE (CAST(APPLICATION_ID AS VARCHAR) AS APPLICATION_ID) FROM applications_train) UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*)))
),
rep AS (
  SELECT feature, (count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_unique
  FROM long GROUP BY feature
)
SELECT feature, n_unique, CAST(row_number() OVER (ORDER BY n_unique DESC, feature) AS INTEGER) AS rank FROM rep
