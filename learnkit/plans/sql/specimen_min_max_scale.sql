WITH s AS ({specimen_complete_rows}),
st AS (SELECT min(sepal_length) a1, max(sepal_length) b1, min(sepal_width) a2, max(sepal_width) b2,
              min(petal_length) a3, max(petal_length) b3, min(petal_width) a4, max(petal_width) b4 FROM s)
SELECT specimen_id,
  CASE WHEN b1 = a1 THEN 0.0 ELSE (sepal_length - a1) / (b1 - a1) * 2 - 1 END AS sepal_length,
  CASE WHEN b2 = a2 THEN 0.0 ELSE (sepal_width - a2) / (b2 - a2) * 2 - 1 END AS sepal_width,
  CASE WHEN b3 = a3 THEN 0.0 ELSE (petal_length - a3) / (b3 - a3) * 2 - 1 END AS petal_length,
  CASE WHEN b4 = a4 THEN 0.0 ELSE (petal_width - a4) / (b4 - a4) * 2 - 1 END AS petal_width
FROM s, st
