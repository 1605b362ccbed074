WITH s AS ({specimen_complete_rows}),
st AS (SELECT avg(sepal_length) m1, stddev_samp(sepal_length) d1, avg(sepal_width) m2, stddev_samp(sepal_width) d2,
              avg(petal_length) m3, stddev_samp(petal_length) d3, avg(petal_width) m4, stddev_samp(petal_width) d4 FROM s)
SELECT specimen_id,
  CASE WHEN d1 IS NULL OR d1 = 0 THEN 0.0 ELSE (sepal_length - m1) / d1 END AS sepal_length,
  CASE WHEN d2 IS NULL OR d2 = 0 THEN 0.0 ELSE (sepal_width - m2) / d2 END AS sepal_width,
  CASE WHEN d3 IS NULL OR d3 = 0 THEN 0.0 ELSE (petal_length - m3) / d3 END AS petal_length,
  CASE WHEN d4 IS NULL OR d4 = 0 THEN 0.0 ELSE (petal_width - m4) / d4 END AS petal_width
FROM s, st
