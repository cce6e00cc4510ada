-- Pearson correlation of every ordered pair of the nine concrete columns.
WITH p AS (SELECT * FROM {{concrete_parsed}} q),
l AS (SELECT * FROM p UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (line_id)))))
SELECT a.feature AS feature_1, b.feature AS feature_2,
       CASE WHEN count(*) >= 2 AND var_pop(a.x) > 0 AND var_pop(b.x) > 0
            THEN greatest(-1.0, least(1.0, corr(a.x, b.x))) END AS corr
FROM l a JOIN l b ON a.line_id = b.line_id
GROUP BY a.feature, b.feature
