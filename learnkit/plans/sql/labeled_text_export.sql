WITH d AS (SELECT review_id, sentiment, replace(replace(replace(text, chr(9), ' '), chr(10), ' '), chr(13), ' ') AS t
           FROM ({review_cleaned}) WHERE review IS NOT NULL)
SELECT review_id, CASE WHEN sentiment IS NOT NULL THEN '__label__' || sentiment || chr(9) || t ELSE t END AS line FROM d
