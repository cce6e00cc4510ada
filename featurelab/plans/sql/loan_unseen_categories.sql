-- Test values of text columns that never occur in the same train column.
WITH tr_long AS (
  SELECT * FROM (SELECT * EXCLUDE (APPLICATION_ID, TARGET) FROM applications_train) UNPIVOT (v FOR feature IN (COLUMNS(*)))
),
te_long AS (
  SELECT * FROM (SELECT * EXCLUDE (APPLICATION_ID) FROM (SELECT DISTINCT * FROM applications_test)) UNPIVOT (v FOR feature IN (COLUMNS(*)))
),
text_cols AS (
  SELECT DISTINCT feature FROM tr_long
  WHERE v <> '' AND NOT regexp_full_match(trim(v), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND lower(trim(v)) <> 'nan'
)
SELECT feature, v AS value, count(*)::BIGINT AS n_test
FROM te_long t
WHERE feature IN (SELECT feature FROM text_cols)
  AND NOT EXISTS (SELECT 1 FROM tr_long r WHERE r.feature = t.feature AND r.v = t.v)
GROUP BY feature, v
