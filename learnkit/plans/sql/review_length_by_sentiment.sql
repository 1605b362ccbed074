WITH lengths AS (SELECT sentiment, length(review) AS size FROM (SELECT DISTINCT * FROM reviews)
                 WHERE split = 'train' AND sentiment IS NOT NULL AND review IS NOT NULL),
placed AS (SELECT sentiment, size, rank() OVER (PARTITION BY sentiment ORDER BY size DESC) - 1 AS longer, count(*) OVER (PARTITION BY sentiment) AS reviews FROM lengths)
SELECT sentiment, percent, reviews, min(size) AS length_at
FROM placed, (SELECT unnest([10, 25, 50, 75, 90, 99]) AS percent)
WHERE 100 * (reviews - longer) >= percent * reviews GROUP BY ALL
