SELECT lower(trim(species)) AS species,
       CASE WHEN petal_length < 2.5 THEN 'vernalis' WHEN petal_length < 4.8 THEN 'montana' ELSE 'palustris' END AS prediction
FROM (SELECT DISTINCT specimen_id, species, petal_length FROM specimens)
WHERE petal_length IS NOT NULL AND petal_length <> -999.0
  AND lower(trim(species)) IN ('vernalis', 'montana', 'palustris')
