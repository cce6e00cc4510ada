-- Distinct training rows whose BUREAU_SCORE_3 is missing, with the raw text.
SELECT APPLICATION_ID, BUREAU_SCORE_3 AS value FROM (SELECT DISTINCT * FROM applications_train)
WHERE BUREAU_SCORE_3 IS NULL OR BUREAU_SCORE_3 = '' OR lower(trim(BUREAU_SCORE_3)) = 'nan'
