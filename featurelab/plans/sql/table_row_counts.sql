-- Rows of every input table.
SELECT 'ticks' AS "table", count(*)::BIGINT AS n FROM ticks
UNION ALL SELECT 'instruments', count(*) FROM instruments
UNION ALL SELECT 'applications_train', count(*) FROM applications_train
UNION ALL SELECT 'applications_test', count(*) FROM applications_test
UNION ALL SELECT 'articles', count(*) FROM articles
UNION ALL SELECT 'concrete_lines', count(*) FROM concrete_lines
UNION ALL SELECT 'digits_train', count(*) FROM digits_train
UNION ALL SELECT 'digits_test', count(*) FROM digits_test
