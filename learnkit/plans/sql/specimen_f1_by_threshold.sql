WITH s AS (SELECT DISTINCT specimen_id, species, petal_length FROM specimens
           WHERE species IS NOT NULL AND petal_length IS NOT NULL AND petal_length <> -999.0),
c AS (SELECT petal_length AS score,
             sum(CASE WHEN lower(trim(species)) = 'palustris' THEN 1 ELSE 0 END) AS pos,
             sum(CASE WHEN lower(trim(species)) = 'palustris' THEN 0 ELSE 1 END) AS neg
      FROM s GROUP BY petal_length),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM c),
t AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM c)
SELECT score AS threshold, 2.0 * tp / (tp + fp + P) AS f1 FROM t, tot WHERE P > 0 AND N > 0
