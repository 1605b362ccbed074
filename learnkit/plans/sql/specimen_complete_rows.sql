SELECT DISTINCT * FROM specimens
WHERE sepal_length IS NOT NULL AND sepal_length <> -999.0 AND sepal_width IS NOT NULL AND sepal_width <> -999.0
  AND petal_length IS NOT NULL AND petal_length <> -999.0 AND petal_width IS NOT NULL AND petal_width <> -999.0
