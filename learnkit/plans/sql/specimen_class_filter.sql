SELECT DISTINCT specimen_id,
  (CASE lower(trim(species)) WHEN 'montana' THEN 0 WHEN 'palustris' THEN 1 END)::INT AS label
FROM specimens WHERE lower(trim(species)) IN ('montana', 'palustris')
