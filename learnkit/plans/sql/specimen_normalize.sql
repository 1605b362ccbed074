WITH s AS (SELECT *, abs(sepal_length) + abs(sepal_width) + abs(petal_length) + abs(petal_width) AS nrm
           FROM ({specimen_complete_rows}))
SELECT specimen_id,
  CASE WHEN nrm = 0 THEN 0.0 ELSE sepal_length / nrm END AS sepal_length,
  CASE WHEN nrm = 0 THEN 0.0 ELSE sepal_width / nrm END AS sepal_width,
  CASE WHEN nrm = 0 THEN 0.0 ELSE petal_length / nrm END AS petal_length,
  CASE WHEN nrm = 0 THEN 0.0 ELSE petal_width / nrm END AS petal_width
FROM s
