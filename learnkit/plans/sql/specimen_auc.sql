WITH s AS (SELECT DISTINCT specimen_id, species, petal_length FROM specimens
           WHERE species IS NOT NULL AND petal_length IS NOT NULL AND petal_length <> -999.0),
r AS (SELECT petal_length AS score, CASE WHEN lower(trim(species)) = 'palustris' THEN 1 ELSE 0 END AS label FROM s),
pairs AS (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS w
          FROM r p JOIN r n ON p.label = 1 AND n.label = 0),
tot AS (SELECT sum(label) AS P, sum(1 - label) AS N FROM r)
SELECT CASE WHEN P > 0 AND N > 0 THEN w / (P * N) END AS auc, P::BIGINT AS positives, N::BIGINT AS negatives
FROM pairs, tot
