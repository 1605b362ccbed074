SELECT review_id, term, cnt::BIGINT AS count FROM ({review_training_counts})
