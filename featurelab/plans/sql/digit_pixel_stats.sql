-- Statistics of every pixel column over the distinct training images (NaN excluded).
WITH d AS (SELECT DISTINCT * FROM digits_train),
l AS (SELECT * FROM (SELECT * EXCLUDE (image_id, label) FROM d) UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*))))
SELECT feature, count(x)::BIGINT AS n, avg(x) AS mean, max(x) AS max, min(x) AS min, stddev_pop(x) AS stddev_pop
FROM (SELECT feature, CASE WHEN isnan(v) THEN NULL ELSE v END AS x FROM l)
GROUP BY feature
