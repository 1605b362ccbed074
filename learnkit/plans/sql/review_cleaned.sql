SELECT DISTINCT review_id, split, sentiment, review,
       replace(replace(replace(review, '"', ''), '\', ''), '<br />', '') AS text
FROM reviews
