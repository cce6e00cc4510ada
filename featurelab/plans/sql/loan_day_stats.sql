-- DAYS_BIRTH and DAYS_EMPLOYED statistics over their numbers.
SELECT feature, count(x)::BIGINT AS n, avg(x) AS mean, max(x) AS max, min(x) AS min, stddev_pop(x) AS stddev_pop
FROM {{loan_numbers}} l WHERE feature IN ('DAYS_BIRTH', 'DAYS_EMPLOYED') GROUP BY feature
