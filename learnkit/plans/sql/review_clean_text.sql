SELECT review_id, text FROM ({review_cleaned})
