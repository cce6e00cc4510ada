-- Statistics of the nine concrete columns over the valid lines.
WITH p AS (SELECT * FROM {{concrete_parsed}} q),
l AS (SELECT * FROM p UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (line_id)))))
SELECT feature, count(x)::BIGINT AS n, avg(x) AS mean, max(x) AS max, min(x) AS min, stddev_pop(x) AS stddev_pop
FROM l GROUP BY feature
