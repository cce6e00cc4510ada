-- Distinct training rows per TARGET value.
SELECT TARGET, count(*)::BIGINT AS n FROM (SELECT DISTINCT * FROM applications_train) GROUP BY TARGET
