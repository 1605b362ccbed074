WITH d AS (SELECT DISTINCT * FROM impressions),
idx AS ({click_category_index}),
cols AS (SELECT * FROM (VALUES ('C1', 0), ('banner_pos', 1), ('site_id', 2), ('site_domain', 3), ('site_category', 4),
          ('app_id', 5), ('app_domain', 6), ('app_category', 7), ('device_model', 8), ('device_type', 9),
          ('device_conn_type', 10), ('C14', 11), ('C15', 12), ('C16', 13), ('C17', 14), ('C18', 15), ('C19', 16),
          ('C20', 17), ('C21', 18)) t(column_name, pos)),
sizes AS (SELECT cols.column_name, pos, count(idx.value) AS m FROM cols LEFT JOIN idx USING (column_name) GROUP BY ALL),
offs AS (SELECT column_name, coalesce(sum(m) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM sizes),
l AS (UNPIVOT (SELECT id, C1, banner_pos, site_id, site_domain, site_category, app_id, app_domain, app_category, device_model,
                      device_type, device_conn_type, C14, C15, C16, C17, C18, C19, C20, C21 FROM d)
      ON COLUMNS(* EXCLUDE (id)) INTO NAME column_name VALUE value),
s AS (SELECT l.id, offs.off + idx.index AS slot FROM l JOIN idx USING (column_name, value) JOIN offs USING (column_name))
SELECT d.id, coalesce(list_sort(list(s.slot) FILTER (WHERE s.slot IS NOT NULL)), [])::INT[] AS active,
       (SELECT sum(m) FROM sizes)::INT AS size
FROM d LEFT JOIN s ON d.id = s.id GROUP BY d.id
