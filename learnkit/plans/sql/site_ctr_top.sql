WITH g AS (SELECT site_id, count(*) AS impressions, sum(CASE WHEN click = '1' THEN 1 ELSE 0 END) AS clicks
           FROM (SELECT DISTINCT * FROM impressions) GROUP BY site_id),
r AS (SELECT row_number() OVER (ORDER BY impressions DESC, site_id ASC) AS rank, * FROM g)
SELECT rank::INT AS rank, site_id, impressions::BIGINT AS impressions, clicks::BIGINT AS clicks, clicks / impressions AS ctr
FROM r WHERE rank <= 20
