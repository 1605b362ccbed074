WITH d AS (SELECT DISTINCT * FROM impressions),
r AS (SELECT banner_pos, avg(click::INT) AS p FROM d GROUP BY banner_pos),
j AS (SELECT click::INT AS y, greatest(least(p, 1 - 1e-15), 1e-15) AS p FROM d JOIN r ON d.banner_pos IS NOT DISTINCT FROM r.banner_pos)
SELECT count(*)::BIGINT AS rows, avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS log_loss FROM j
