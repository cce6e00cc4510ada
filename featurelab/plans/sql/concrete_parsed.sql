-- Valid concrete lines as nine doubles (fields after the ninth ignored).
WITH f AS (
  SELECT line_id, string_split(line, ',') AS p FROM concrete_lines
),
t AS (
  SELECT line_id, len(p) AS nf,
         [regexp_replace(x, '^[ \t\r]+|[ \t\r]+$', '', 'g') FOR x IN p[1:9]] AS v
  FROM f
),
ok AS (
  SELECT * FROM t
  WHERE nf >= 9 AND len(list_filter(v, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0
)
SELECT line_id, CAST(v[1] AS DOUBLE) AS cement, CAST(v[2] AS DOUBLE) AS slag, CAST(v[3] AS DOUBLE) AS flyash,
       CAST(v[4] AS DOUBLE) AS water, CAST(v[5] AS DOUBLE) AS superplasticizer, CAST(v[6] AS DOUBLE) AS coarseaggregate,
       CAST(v[7] AS DOUBLE) AS fineaggregate, CAST(v[8] AS DOUBLE) AS age, CAST(v[9] AS DOUBLE) AS csMPa
FROM ok
