WITH g AS (SELECT specimen_id, count(*) AS n, any_value(species) AS species, any_value(sepal_length) AS sepal_length,
                  any_value(sepal_width) AS sepal_width, any_value(petal_length) AS petal_length, any_value(petal_width) AS petal_width
           FROM specimens GROUP BY specimen_id)
SELECT specimen_id, 'duplicate' AS problem FROM g WHERE n > 1
UNION ALL SELECT specimen_id, 'null_species' FROM g WHERE species IS NULL
UNION ALL SELECT specimen_id, 'unknown_species' FROM g WHERE species IS NOT NULL AND lower(trim(species)) NOT IN ('vernalis', 'montana', 'palustris')
UNION ALL SELECT specimen_id, 'noncanonical_species' FROM g WHERE lower(trim(species)) IN ('vernalis', 'montana', 'palustris') AND lower(trim(species)) <> species
UNION ALL SELECT specimen_id, 'missing_sepal_length' FROM g WHERE sepal_length IS NULL OR sepal_length = -999.0
UNION ALL SELECT specimen_id, 'missing_sepal_width' FROM g WHERE sepal_width IS NULL OR sepal_width = -999.0
UNION ALL SELECT specimen_id, 'missing_petal_length' FROM g WHERE petal_length IS NULL OR petal_length = -999.0
UNION ALL SELECT specimen_id, 'missing_petal_width' FROM g WHERE petal_width IS NULL OR petal_width = -999.0
