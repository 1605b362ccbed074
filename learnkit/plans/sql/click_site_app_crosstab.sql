SELECT site_category, app_category, count(*) AS impressions, count(*) FILTER (click = '1') AS clicks,
       count(*) FILTER (click = '1') / count(*) AS ctr
FROM ({click_rows}) GROUP BY ALL
