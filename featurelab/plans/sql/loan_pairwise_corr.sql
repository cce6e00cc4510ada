-- Pearson correlation of every ordered column pair over the rows where both are numbers.
WITH l AS (SELECT * FROM {{loan_numbers}} n),
names AS (SELECT DISTINCT feature FROM l),
pairs AS (
  SELECT a.feature AS feature_1, b.feature AS feature_2, a.x AS x, b.x AS y
  FROM l a JOIN l b ON a.rid = b.rid
  WHERE a.x IS NOT NULL AND b.x IS NOT NULL
),
agg AS (
  SELECT feature_1, feature_2,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN greatest(-1.0, least(1.0, corr(x, y))) END AS corr
  FROM pairs GROUP BY feature_1, feature_2
)
SELECT a.feature AS feature_1, b.feature AS feature_2, g.corr
FROM names a CROSS JOIN names b
LEFT JOIN agg g ON g.feature_1 = a.feature AND g.feature_2 = b.feature
