WITH d AS (SELECT review_id, text FROM ({review_cleaned}) WHERE review IS NOT NULL AND review <> ''),
g AS (SELECT text, min(review_id) AS group_id, count(*) AS group_size FROM d GROUP BY text HAVING count(*) >= 2)
SELECT review_id, group_id, group_size::BIGINT AS group_size FROM d JOIN g USING (text)
