WITH once AS (SELECT DISTINCT * FROM impressions),
old AS (FROM once UNPIVOT INCLUDE NULLS (value FOR column_name IN (C1, banner_pos, site_id, site_domain, site_category, app_id, app_domain, app_category, device_model, device_type,
                device_conn_type, C14, C15, C16, C17, C18, C19, C20, C21))),
new AS (FROM impressions_test UNPIVOT INCLUDE NULLS (value FOR column_name IN (C1, banner_pos, site_id, site_domain, site_category, app_id, app_domain, app_category, device_model, device_type,
           device_conn_type, C14, C15, C16, C17, C18, C19, C20, C21))),
counts AS (SELECT column_name, value, sum(a) AS a, sum(b) AS b
           FROM (SELECT column_name, value, 1 AS a, 0 AS b FROM old UNION ALL SELECT column_name, value, 0, 1 FROM new) GROUP BY ALL)
SELECT column_name, coalesce(sum(b) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       count(*) FILTER (a = 0 AND value IS NOT NULL) AS unseen_values,
       coalesce(sum(b) FILTER (a = 0 AND value IS NOT NULL), 0)::BIGINT AS unseen_rows,
       sum(abs(a / (SELECT count(DISTINCT id) FROM impressions) - b / (SELECT count(*) FROM impressions_test))) / 2 AS distance
FROM counts GROUP BY column_name
