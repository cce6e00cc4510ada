-- Distinct training rows in long form with each value read as a number (or NULL).
SELECT rid, feature, CASE WHEN regexp_full_match(trim(v), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                          THEN CAST(trim(v) AS DOUBLE) END AS x, v
FROM (
  SELECT * FROM (
    SELECT row_number() OVER () AS rid, * REPLACE (CAST(APPLICATION_ID AS VARCHAR) AS APPLICATION_ID)
    FROM (SELECT DISTINCT * FROM applications_train)
  ) UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (rid))))
)
