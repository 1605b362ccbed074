WITH s AS ({specimen_complete_rows}),
v AS (SELECT 0 AS slot, sepal_length AS value FROM s UNION SELECT 1, sepal_width FROM s
      UNION SELECT 2, petal_length FROM s UNION SELECT 3, petal_width FROM s),
slots AS (SELECT * FROM (VALUES (0), (1), (2), (3)) t(slot)),
c AS (SELECT slot, count(*) AS n, list(value ORDER BY value) AS vals FROM v GROUP BY slot)
SELECT slots.slot::INT AS slot, coalesce(n, 0)::BIGINT AS distinct_values, coalesce(n, 0) <= 4 AS categorical,
       CASE WHEN coalesce(n, 0) <= 4 THEN vals END AS values_map
FROM slots LEFT JOIN c ON slots.slot = c.slot
