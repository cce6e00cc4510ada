-- Statistics of every column whose non-missing values are all numbers.
SELECT feature, count(x)::BIGINT AS n, avg(x) AS mean, max(x) AS max, min(x) AS min, stddev_pop(x) AS stddev_pop
FROM {{loan_numbers}} l GROUP BY feature
HAVING count(x) > 0 AND (feature = 'APPLICATION_ID' OR count(*) FILTER (
  WHERE x IS NULL AND v IS NOT NULL AND v <> '' AND lower(trim(v)) <> 'nan') = 0)
