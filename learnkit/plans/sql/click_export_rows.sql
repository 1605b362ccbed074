WITH tr AS (SELECT *, 'train' AS source FROM ({click_rows})),
te AS (SELECT *, NULL::VARCHAR AS click, 'test' AS source,
              CASE WHEN regexp_full_match(hour, '[0-9]{8}') THEN try_strptime('20' || hour, '%Y%m%d%H') END AS ts
       FROM impressions_test),
u AS (SELECT id, source, click, C1, banner_pos, site_id, site_domain, site_category, app_id, app_domain, app_category,
             device_id, device_model, device_type, device_conn_type, C14, C15, C16, C17, C18, C19, C20, C21,
             hour(ts)::VARCHAR AS hour_of_day, (dayofweek(ts) + 1)::VARCHAR AS day_of_week FROM tr
      UNION ALL BY NAME
      SELECT id, source, click, C1, banner_pos, site_id, site_domain, site_category, app_id, app_domain, app_category,
             device_id, device_model, device_type, device_conn_type, C14, C15, C16, C17, C18, C19, C20, C21,
             hour(ts)::VARCHAR AS hour_of_day, (dayofweek(ts) + 1)::VARCHAR AS day_of_week FROM te),
l AS (UNPIVOT u ON COLUMNS(* EXCLUDE (id, source, click)) INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, count(*) AS cnt FROM l WHERE source = 'train' GROUP BY ALL),
idx AS (SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value ASC) - 1) AS index FROM c),
sizes AS (SELECT column_name, count(*) AS m FROM idx GROUP BY ALL),
keys AS (SELECT id, source, click, column_name FROM u,
         (SELECT unnest(['C1', 'banner_pos', 'site_id', 'site_domain', 'site_category', 'app_id', 'app_domain', 'app_category',
                         'device_id', 'device_model', 'device_type', 'device_conn_type', 'C14', 'C15', 'C16', 'C17', 'C18',
                         'C19', 'C20', 'C21', 'hour_of_day', 'day_of_week']) AS column_name)),
v AS (SELECT k.id, k.source, k.click, k.column_name, coalesce(idx.index, sizes.m, 0) AS index
      FROM keys k LEFT JOIN l ON k.id = l.id AND k.source = l.source AND k.column_name = l.column_name
      LEFT JOIN idx ON l.column_name = idx.column_name AND l.value = idx.value
      LEFT JOIN sizes ON k.column_name = sizes.column_name)
PIVOT (SELECT id, source, click::INT AS click, column_name || '_idx' AS column_name, index::INT AS index FROM v)
ON column_name USING first(index) GROUP BY id, source, click
