-- Distinct images per split and label.
SELECT split, label, count(*)::BIGINT AS n FROM (
  SELECT 'train' AS split, label FROM (SELECT DISTINCT * FROM digits_train)
  UNION ALL
  SELECT 'test', label FROM (SELECT DISTINCT * FROM digits_test)
) GROUP BY split, label
