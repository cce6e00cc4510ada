-- Complete distinct images with their 784 pixels as one row-major list.
WITH u AS (
  SELECT 'train' AS split, * FROM (SELECT DISTINCT * FROM digits_train)
  UNION ALL
  SELECT 'test', * FROM (SELECT DISTINCT * FROM digits_test)
)
SELECT split, image_id, label, features FROM (
  SELECT split, image_id, label, list_value(*COLUMNS('^pixel_')) AS features FROM u
)
WHERE label IS NOT NULL AND len(list_filter(features, lambda v: v IS NULL)) = 0
