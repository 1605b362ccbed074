SELECT (dayofweek(ts) + 1)::INT AS day_of_week, hour(ts)::INT AS hour_of_day, count(*)::BIGINT AS impressions,
       sum(CASE WHEN click = '1' THEN 1 ELSE 0 END)::BIGINT AS clicks,
       sum(CASE WHEN click = '1' THEN 1 ELSE 0 END) / count(*) AS ctr
FROM ({click_rows}) WHERE ts IS NOT NULL GROUP BY ALL
