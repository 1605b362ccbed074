SELECT CASE lower(trim(species)) WHEN 'vernalis' THEN 0.0 WHEN 'montana' THEN 1.0 ELSE 2.0 END::DOUBLE AS label,
       [sepal_length, sepal_width, petal_length, petal_width]::DOUBLE[] AS features
FROM ({specimen_complete_rows}) WHERE lower(trim(species)) IN ('vernalis', 'montana', 'palustris')
