WITH d AS (SELECT DISTINCT id, device_id FROM impressions),
c AS (SELECT device_id, count(*) AS rows FROM d WHERE device_id IS NOT NULL GROUP BY device_id)
SELECT device_id, rows::BIGINT AS rows FROM c WHERE rows >= 0.01 * (SELECT count(*) FROM d)
