-- The first 20 rows of each application table by APPLICATION_ID.
SELECT * FROM (
  (SELECT 'train' AS split, * FROM applications_train ORDER BY APPLICATION_ID LIMIT 20)
  UNION ALL BY NAME
  (SELECT 'test' AS split, NULL::VARCHAR AS TARGET, * FROM applications_test ORDER BY APPLICATION_ID LIMIT 20)
)
