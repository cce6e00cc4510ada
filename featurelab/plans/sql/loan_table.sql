-- Distinct valid train rows and distinct test rows in one application table.
SELECT APPLICATION_ID, split, TARGET, * EXCLUDE (APPLICATION_ID, split, TARGET) FROM (
  SELECT 'train' AS split, * FROM (SELECT DISTINCT * FROM applications_train) WHERE TARGET IN ('0', '1')
  UNION ALL BY NAME
  SELECT 'test' AS split, NULL::VARCHAR AS TARGET, * FROM (SELECT DISTINCT * FROM applications_test)
)
