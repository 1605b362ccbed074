WITH s AS (SELECT DISTINCT * FROM specimens)
SELECT specimen_id,
  CASE WHEN sepal_length < -0.5 THEN 0 WHEN sepal_length < 0 THEN 1 WHEN sepal_length < 0.5 THEN 2 WHEN sepal_length IS NOT NULL THEN 3 END::INT AS sepal_length_bucket,
  CASE WHEN sepal_width < -0.5 THEN 0 WHEN sepal_width < 0 THEN 1 WHEN sepal_width < 0.5 THEN 2 WHEN sepal_width IS NOT NULL THEN 3 END::INT AS sepal_width_bucket,
  CASE WHEN petal_length < -0.5 THEN 0 WHEN petal_length < 0 THEN 1 WHEN petal_length < 0.5 THEN 2 WHEN petal_length IS NOT NULL THEN 3 END::INT AS petal_length_bucket,
  CASE WHEN petal_width < -0.5 THEN 0 WHEN petal_width < 0 THEN 1 WHEN petal_width < 0.5 THEN 2 WHEN petal_width IS NOT NULL THEN 3 END::INT AS petal_width_bucket
FROM s
