SELECT DISTINCT *, CASE WHEN regexp_full_match(hour, '[0-9]{8}') THEN try_strptime('20' || hour, '%Y%m%d%H') END AS ts
FROM impressions
