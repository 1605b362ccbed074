WITH d AS (SELECT DISTINCT * FROM impressions),
l AS (UNPIVOT (SELECT C1, banner_pos, site_id, site_domain, site_category, app_id, app_domain, app_category, device_model,
                      device_type, device_conn_type, C14, C15, C16, C17, C18, C19, C20, C21 FROM d)
      ON COLUMNS(*) INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, count(*) AS cnt FROM l GROUP BY ALL)
SELECT column_name, value, cnt::BIGINT AS count,
       (row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value ASC) - 1)::INT AS index
FROM c
